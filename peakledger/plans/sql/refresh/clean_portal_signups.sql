SELECT DISTINCT * FROM standard_signups
