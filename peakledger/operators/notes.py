"""Find enrollments whose free-text notes contradict their status."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.text import standard_status, trimmed
from peakledger.operators.signups import ACTIVE, INACTIVE, OPTED_OUT

_PROGRAM_PATTERN = r"(?:the |their |his |her |our )?(?:program\w*|scheme|plan|enrol?lment|contract|participation|membership)"
# A verb such as "cancelled" refers to the program only if it has no other object.
_NO_OBJECT_LOOKAHEAD = r"(?=\W*$| (?:in|on|as of|last|this|by|over|after|because|due|today|yesterday|already|for good)\b)"

# Regular expressions for the phrases staff use to describe a home's actual status. They expect lowercase text.
ACTIVE_PATTERNS = (
    r"re-?(?:enroll?|activat|join|instat)\w*",
    r"back (?:on board|online|in the (?:program\w*|scheme))",
    r"opted (?:back )?in",
    r"signed (?:back up|up again)",
    r"(?:still|confirmed|remains|as|is|now) (?:active|enrolled|live|participating)",
    r"(?:wants?|decided|asked|agreed) to (?:stay|remain|continue)",
    r"(?:enrol?lment|paperwork|registration|sign-?up) (?:is |was )?(?:complete|finished|done)\w*",
    r"(?:participat(?:ing|ed|es)|t(?:ook|aking|akes) part) in",
    r"shows? (?:cuts|reductions)",
)
OPT_OUT_PATTERNS = (
    r"opt(?:ed|ing|s)?[ -]out(?! of (?:\S+ ){0,3}(?:events?|calls?|e-?mails?|texts?|newsletters?)\b)",
    rf"(?:leave|leaving|left|quit\w*|cancel\w*|ended|terminat\w+|dropped out of|removed from) {_PROGRAM_PATTERN}",
    rf"(?:cancel(?:l?ed)?|quit|dropped out){_NO_OBJECT_LOOKAHEAD}",
    rf"(?:wants?|decided|asked|requested) (?:out|to (?:leave|withdraw|stop|be removed)){_NO_OBJECT_LOOKAHEAD}",
    r"(?:no longer|not|\w+n't) (?:wants?|wish\w*) to (?:participate|take part|continue|stay|be enrolled)",
    r"no longer interested",
    r"(?:un|dis|de)-?enroll?\w*",
    r"withdr(?:ew|awn)",
    r"moved (?:out|away)|sold the (?:house|home|property)",
)
INACTIVE_PATTERNS = (
    r"(?:been|gone|went|is) (?:dark|silent)",
    r"offline|unplugged|disconnected|uninstalled",
    r"stopped (?:reporting|responding)",
    r"should be (?:inactive|suspended)",
    r"no longer (?:active|enrolled|participating|responding)",
)

# Ignore a phrase that follows a negation with at most three words in between.
NEGATION_PATTERN = r"(?:\bnot|\bnever|\bno|n't|\bdeclin\w+|\brefus\w+|\bagainst|\bwithout)(?: \w+){0,3} "
# Ignore a phrase that follows a hedge word in the same clause, which makes it a question or a hypothetical.
HEDGE_PATTERN = r"\b(?:how|whether|if|unless|about|might|could|would|consider\w*|explain\w*|threaten\w*|offered|invited)\b.*"
# Ignore a phrase that only modifies one of these nouns, as in "opt-out form".
MENTION_SUFFIX_PATTERN = r" (?:faq|form|policy|link|process|instructions|rules?|page|fee|deadline|option|leaflet|offer|button)s?\b"

SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?;])\s+|[\r\n]+"
_CLAUSE_BOUNDARY_PATTERN = r"[,:]| (?:and|but|although|though|however|then|so) "

# Takes rows with ``notes`` and adds the ``last`` claim, the ``status_statements`` count and ``notes_disagree``.
NoteClassifier = Callable[[DataFrame], DataFrame]


def _has_affirmative_match(clause: Column, patterns: Sequence[str]) -> Column:
    pattern = rf"\b(?:{'|'.join(patterns)})\b"
    return clause.rlike(f"{pattern}(?!{MENTION_SUFFIX_PATTERN})") & ~clause.rlike(
        f"(?:{NEGATION_PATTERN}|{HEDGE_PATTERN}){pattern}"
    )


def _infer_status(clause: Column) -> Column:
    return (
        F.when(_has_affirmative_match(clause, ACTIVE_PATTERNS), ACTIVE)
        .when(_has_affirmative_match(clause, OPT_OUT_PATTERNS), OPTED_OUT)
        .when(_has_affirmative_match(clause, INACTIVE_PATTERNS), INACTIVE)
    )


def phrase_claim(statement: Column) -> Column:
    """Infer a sentence's status from the last clause that implies one. Questions imply no status."""
    statuses = F.array_compact(
        F.transform(
            F.split(F.lower(statement), _CLAUSE_BOUNDARY_PATTERN), _infer_status
        )
    )
    status = F.when(~statement.rlike(r"\?\s*$"), F.try_element_at(statuses, F.lit(-1)))
    return F.struct(
        status.alias("implied_status"), trimmed(statement).alias("evidence")
    )


def judge_by_phrases(rows: DataFrame) -> DataFrame:
    """Classify rows with non-empty ``notes`` using the phrase patterns, replacing that column with the results.

    This needs no labelled data, but misses other phrasings and cannot identify the subject of a sentence.
    """
    sentences = F.transform(F.split("notes", SENTENCE_BOUNDARY_PATTERN), phrase_claim)
    claims = F.filter(sentences, lambda claim: claim["implied_status"].isNotNull())

    def summarize_claims(note_claims: Column) -> Column:
        return F.struct(
            F.try_element_at(note_claims, F.lit(-1)).alias("last"),
            F.size(note_claims).alias("status_statements"),
            (F.size(F.array_distinct(note_claims["implied_status"])) > 1).alias(
                "notes_disagree"
            ),
        )

    return (
        rows.filter(F.col("notes") != "")
        .select("*", F.inline(F.transform(F.array(claims), summarize_claims)))
        .drop("notes")
    )


def find_note_status_conflicts(
    enrollments: DataFrame, classifier: NoteClassifier = judge_by_phrases
) -> DataFrame:
    """Return enrollments whose notes contradict the recorded status, with the conflicting sentence as evidence.

    Notes are call logs in which later entries supersede earlier ones, so every sentence is classified and the last
    one that implies a status is used. An implied ``inactive`` conflicts only with an active status.
    ``status_statements`` counts such sentences, and ``notes_disagree`` flags notes in which they are inconsistent.
    """
    base_cols = ["enrollment_id", "customer_id", "program_id", "status"]
    recorded = standard_status("status")
    implied = F.col("last.implied_status")
    is_conflict = (recorded != implied) & ((implied != INACTIVE) | (recorded == ACTIVE))
    classified = classifier(enrollments.select(*base_cols, "notes"))
    return classified.filter(is_conflict).select(
        *base_cols, "last.*", "status_statements", "notes_disagree"
    )
