SELECT * FROM clean_portal_signups
WHERE iso_market IN ('LAKEISO', 'RIDGEISO')
    AND partner_name IN ('Quillheat', 'Ombrel Home', 'vurnelo')
    AND enrollment_date BETWEEN DATE '2023-01-01' AND DATE '2024-11-24'
