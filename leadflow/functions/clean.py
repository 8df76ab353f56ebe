"""Column cleaners for raw CRM text.

Every function maps ``Column -> Column`` with built-in Spark expressions,
so they stay inside whole-stage code generation and never call Python per
row. Missing values, in any spelling the dumps use, come out as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted email shape: local part, '@', one domain label, '.', the rest.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+\z"
# Accepted phone shape: optional '+c ' or '+cc ' prefix, then 3-3-4 digits
# with optional parentheses and one optional space, dot or hyphen between groups.
PHONE_PATTERN = r"^(\+\d{1,2}\s)?\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}\z"
# Eight digits, the only shape the yyyyMMdd parser accepts.
YMD_PATTERN = r"^[0-9]{8}\z"
# Placeholder used where a greeting or agent name is missing.
PLACEHOLDER_NAME = "Taylor"
# Greeting used where a client name leaves no usable token.
PLACEHOLDER_GREETING = "there"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*\z")


def is_present(c: Column | str) -> Column:
    """True when the value is neither null nor blank."""
    return ~is_blank(c)


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else passes through."""
    c = _col(c)
    return F.when(c != "", c)


def parse_ymd(c: Column | str) -> Column:
    """Date from the first eight characters read as yyyyMMdd, else NULL.

    Float tails (``20180822.0``) parse; blanks, impossible dates
    (``20180231``) and other shapes (``07/04/2018``) give NULL.
    """
    head = F.substring(_col(c), 1, 8)
    return F.when(head.rlike(YMD_PATTERN), F.try_to_date(head, "yyyyMMdd"))


def ymd_midnight(c: Column | str) -> Column:
    """The yyyyMMdd date as a timestamp without zone at midnight."""
    return parse_ymd(c).cast("timestamp_ntz")


def clean_email(c: Column | str) -> Column:
    """Lower-cased address when the whole value is a valid address, else NULL.

    Validation precedes any trimming, so a space-padded address is invalid.
    """
    c = _col(c)
    return F.when(c.rlike(EMAIL_PATTERN), F.lower(c))


def clean_phone(c: Column | str) -> Column:
    """All digits of a well-formed phone number, country code kept, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PHONE_PATTERN), F.regexp_replace(c, r"[^0-9]", ""))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    All other letters are lower-cased, so ``mary-jane o'neil`` becomes
    ``Mary-Jane O'Neil``. The text is cut into letter and non-letter runs and
    each run is capitalised, which ``initcap`` alone cannot do because it
    only breaks words at spaces.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def clean_person_name(c: Column | str) -> Column:
    """Greeting-ready name: first and last token, title-cased.

    Trims, removes everything from the first '(' to the last ')', keeps
    only ASCII letters, digits, spaces and hyphens, splits on spaces
    (dropping empty tokens) and keeps the first and last token. A NULL name
    or no remaining token gives the greeting placeholder.
    """
    c = _col(c)
    text = F.regexp_replace(F.trim(c), r"(?s)\(.*\)", "")
    text = F.regexp_replace(text, r"[^a-zA-Z0-9 -]", "")
    tokens = F.filter(F.split(text, " "), lambda t: t != "")
    n = F.size(tokens)
    picked = (
        F.when(n == 1, F.get(tokens, 0))
        .when(n >= 2, F.concat_ws(" ", F.get(tokens, 0), F.get(tokens, n - 1)))
    )
    return F.coalesce(title_case(picked), F.lit(PLACEHOLDER_GREETING))


def first_token(c: Column | str) -> Column:
    """Text before the first space (all of it when there is none)."""
    return F.get(F.split(_col(c), " ", 2), 0)


def rest_after_first_token(c: Column | str) -> Column:
    """Text after the first space, NULL when there is no space."""
    return F.get(F.split(_col(c), " ", 2), 1)


def status_code(c: Column | str) -> Column:
    """Leading code of a ``CODE-description`` label, trimmed; empty is NULL."""
    return empty_to_null(F.trim(F.substring_index(_col(c), "-", 1)))


def clean_campaign(c: Column | str) -> Column:
    """Lower-cased tracking tag; NULL, empty and all-digit tags are missing."""
    c = _col(c)
    return F.when(~c.rlike(r"^[0-9]*\z"), F.lower(c))


def parse_fee(c: Column | str) -> Column:
    """Whole-unit lower bound of a stated fee range such as ``$1,200.50-$1,500``."""
    head = F.substring_index(_col(c), "-", 1)
    digits = F.regexp_replace(head, r"[^0-9.]", "")
    whole = F.substring_index(digits, ".", 1)
    return empty_to_null(whole).try_cast("bigint")


def encode_id(c: Column | str) -> Column:
    """Base64 of the id's decimal text."""
    return F.base64(F.encode(_col(c).cast("string"), "UTF-8"))


def agent_display_name(login: Column | str) -> Column:
    """Display name ``First I.`` from a ``<first><initial>`` login.

    NULL and the automated ``SYSTEM`` login give the placeholder.
    """
    login = _col(login)
    n = F.length(login)
    initial = F.upper(F.substring(login, -1, 1))
    first = F.substring(login, 1, n - 1)
    first = F.concat(F.upper(F.substring(first, 1, 1)), F.lower(F.substring(first, 2, n)))
    built = F.when(n == 1, F.concat(initial, F.lit("."))).otherwise(
        F.concat(first, F.lit(" "), initial, F.lit("."))
    )
    return F.when(login.isNull() | (login == "SYSTEM"), F.lit(f"{PLACEHOLDER_NAME} M.")).otherwise(built)


def flag_int(c: Column | str) -> Column:
    """0/1 flag from ``0``, ``0.0``, ``1``, ``1.0``; anything else NULL."""
    c = _col(c)
    return F.when(c.isin("0", "0.0"), F.lit(0)).when(c.isin("1", "1.0"), F.lit(1))


def contains_any(c: Column | str, words) -> Column:
    """True when any of ``words`` occurs in the text (case-sensitive)."""
    c = _col(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond
