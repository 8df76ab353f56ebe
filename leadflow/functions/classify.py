"""Rule-driven classifiers compiled to native ``when`` chains.

Rules are plain data (ordered lists of ``(class, keywords)``); the first
class with a keyword occurring in the text wins. Compiling them into one
``CASE WHEN`` keeps classification JVM-side and inside code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.clean import _col, clean_campaign, contains_any

Rules = Sequence[tuple[str, Sequence[str]]]

# Call-outcome taxonomy: agent role of a lower-cased dispo label.
ROLE_RULES: Rules = (
    ("Fronter", (
        "apset", "apconfirmed", "aprschld", "ows", "lms", "gotrid", "cbk", "cant", "email",
        "notenough", "nas", "awc", "mbf", "clsrnoap", "nit", "moveto", "dnc", "custnoap", "dna",
        "wrong", "asm", "notwknumb", "spanish", "allbusy", "mtg not qualified (no fraud)",
    )),
    ("Closer", ("sale", "ccbk", "sentvo-sent to vo", "24follow", "cancelsave")),
)
ROLE_DEFAULT = "Other"

# Call-outcome taxonomy: sentiment of a lower-cased dispo label.
SENTIMENT_RULES: Rules = (
    ("Negative", (
        "ows", "gotrid", "cant", "notenough", "awc", "clsrnoap", "moveto", "custnoap", "spanish",
        "nosale", "cancelsave", "mtg not qualified (no fraud)",
    )),
    ("Positive", ("apset", "apconfirmed", "aprschld", "sale", "sentvo-sent to vo")),
)
SENTIMENT_DEFAULT = "Neutral"

# Call-outcome taxonomy: whether the call reached the client.
CONTACT_TYPE_RULES: Rules = (
    ("Not Contacted", (
        "lms", "cbk", "email", "nas", "mbf", "nit", "dnc", "dna", "wrong", "asm", "notwknumb",
        "allbusy", "24follow",
    )),
    ("Contacted", (
        "apset", "apconfirmed", "aprschld", "ows", "gotrid", "cant", "notenough", "awc",
        "clsrnoap", "moveto", "custnoap", "spanish", "sale", "sentvo", "cancelsave",
    )),
)
CONTACT_TYPE_DEFAULT = "Admin"

# Lower-cased dispo label patterns that mark administrative activity rather
# than a conversation with the client; such dispos never name the last agent.
ADMIN_DISPO_PATTERNS: Sequence[str] = (
    "filepayupdate", "fileupdate", "closer", "dupe", "fixerror", "oth", "callasap", "unreserve",
    "2ndfr", "undoholdsale", "rshsale", "spam", "undocancel", "qarecover", "undopendingcancel",
    "vonurt", "taskdone", "temp dnc", "error", "pendingcancel", "frchg", "holdsale", "vocbk",
    "voblowout", "votask", "attyupdate", "attyvo",
)

# The lower-cased dispo label of a completed sale.
SALE_LABEL = "sale-sales completed"

# Terminal lastdispo codes that take a lead out of every marketing list.
TERMINAL_CODES: Sequence[str] = ("DNC", "WRONG", "GOTRID", "AWC", "CANT", "NIT")


def classify(c: Column | str, rules: Rules, default: str | None) -> Column:
    """First class whose keyword occurs in ``c``; ``default`` otherwise; NULL stays NULL."""
    c = _col(c)
    expr = None
    for label, words in rules:
        cond = contains_any(c, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    return F.when(c.isNotNull(), expr)


def dispo_role(label: Column | str) -> Column:
    return classify(label, ROLE_RULES, ROLE_DEFAULT)


def dispo_sentiment(label: Column | str) -> Column:
    return classify(label, SENTIMENT_RULES, SENTIMENT_DEFAULT)


def dispo_contact_type(label: Column | str) -> Column:
    return classify(label, CONTACT_TYPE_RULES, CONTACT_TYPE_DEFAULT)


def is_admin_dispo(label: Column | str) -> Column:
    return contains_any(label, ADMIN_DISPO_PATTERNS)


# ---------------------------------------------------------------------------
# Lead medium, brand and source


def lead_medium(lead_source: Column | str) -> Column:
    """Facebook, Inbound Call or Organic / Untracked from the raw lead source."""
    s = F.lower(_col(lead_source))
    return (
        F.when(s.contains("facebook"), F.lit("Facebook"))
        .when(s.contains("call"), F.lit("Inbound Call"))
        .otherwise(F.lit("Organic / Untracked"))
    )


def brand(lead_source: Column | str, brand_map: Mapping[str, str] | None = None) -> Column:
    """Exact, case-sensitive lookup of the lead source; unmapped values pass through."""
    c = _col(lead_source)
    if not brand_map:
        return c
    m = F.create_map(*[F.lit(x) for kv in brand_map.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


# Tier 1: what the caller said they heard. Only the listed casings match.
HEARD_RULES: Rules = (
    ("Radio", ("RADIO", "Radio", "radio")),
    ("PPC", ("ONLINE SEARCH", "Online Search")),
    ("Facebook", ("FACEBOOK", "Facebook", "facebook")),
    ("TV", ("TV", "Tv", "tv")),
)
# Tier 3: lower-cased utm_source.
UTM_SOURCE_RULES: Rules = (
    ("Facebook", ("facebook",)),
    ("PPC", ("google", "bing", "youtube", "msn", "adroll", "linkedin")),
    ("BBB", ("bbb",)),
)
# Tier 4: lower-cased SubSource.
SUBSOURCE_RULES: Rules = (
    ("FB Call", ("facebook inbound call",)),
    ("Referral", ("refer",)),
    ("Facebook", ("facebook", "fb")),
    ("PPC", ("online search", "google", "bing", "youtube", "msn", "adroll", "linkedin")),
    ("TV", ("tv",)),
    ("BBB", ("bbb",)),
    ("Radio", ("radio",)),
)


def _first_hit(c: Column, rules: Rules, otherwise: Column) -> Column:
    expr = None
    for label, words in rules:
        cond = contains_any(c, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(otherwise)


def lead_source(
    hearduson: Column | str,
    utm_campaign: Column | str,
    utm_source: Column | str,
    subsource: Column | str,
    medium: Column,
) -> Column:
    """Tiered source decision; the first tier whose condition holds decides."""
    heard = _col(hearduson)
    campaign = F.lower(_col(utm_campaign))
    usource = clean_campaign(utm_source)
    sub = F.lower(_col(subsource))
    return (
        F.when(is_present_nonempty(heard), _first_hit(heard, HEARD_RULES, F.lit("Other")))
        .when(F.coalesce(campaign.contains("chatbot"), F.lit(False)), F.lit("Facebook Messenger"))
        .when(usource.isNotNull(), _first_hit(usource, UTM_SOURCE_RULES, F.lit("Other")))
        .when(is_present_nonempty(sub), _first_hit(sub, SUBSOURCE_RULES, medium))
        .otherwise(medium)
    )


def is_present_nonempty(c: Column) -> Column:
    """Present means neither NULL nor the empty string."""
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------------------
# Workflow stages of post-sale property files

# Stage names in report order, with the report column each is summed into.
STAGES: Sequence[tuple[str, str]] = (
    ("Sale Date", "sale_date"),
    ("Doc Date", "doc_date"),
    ("Welcome", "welcome"),
    ("Estoppel", "estoppel"),
    ("Inventory", "inventory"),
    ("Inventory - New", "inventory_new"),
    ("Inventory - Active", "inventory_active"),
    ("Inventory - Unsold", "inventory_unsold"),
    ("Inventory - Scheduled", "inventory_scheduled"),
    ("Inventory - Ready to Relist", "inventory_ready_to_relist"),
    ("Purchase Agreement", "purchase_agreement"),
    ("Hold", "hold"),
    ("Execution", "execution"),
    ("Transfered", "transfered"),
    ("Check Requested", "check_requested"),
    ("Closed", "closed"),
)
TRANSFER_STAGE = ("Transfer Days", "transfer_days")
# Generated milestone events: the sale, the documents and the as-of date.
MILESTONES = ("Sale Date", "Doc Date", "Today")

# Raw status codes and audit texts of the property feeds, by stage.
# Exact and case-sensitive; earlier entries win.
STAGE_LABELS: Sequence[tuple[str, Sequence[str]]] = (
    ("Welcome", ("2", "Welcome Packet Sent", "STATUS CHANGED TO Welcome")),
    ("Estoppel", ("3", "3b", "Estoppel Sent", "Estoppel Received", "STATUS CHANGED TO Estoppel")),
    ("Inventory", ("Listings",)),
    ("Inventory - Scheduled", ("Scheduled",)),
    ("Purchase Agreement", ("3a", "PA Sent to Buyer")),
    ("Execution", ("4a", "5", "6a", "7a", "Deed Prep", "Recording")),
    ("Transfered", ("8", "9", "9a")),
    ("Check Requested", ("CHECK-Check Request",)),
    ("Closed", ("10",)),
)
# The transfer report also maps the transfer status code.
TRANSFER_LABELS: Sequence[tuple[str, Sequence[str]]] = (("Transfer Days", ("1b",)),)


def stage_label_map(include_transfer: bool = False) -> dict[str, str]:
    """Raw label -> stage; stage names map to themselves; first rule wins."""
    out: dict[str, str] = {}
    rules = list(STAGE_LABELS) + (list(TRANSFER_LABELS) if include_transfer else [])
    for stage, labels in rules:
        for raw in labels:
            out.setdefault(raw, stage)
    for stage, _ in STAGES:
        if stage not in ("Sale Date", "Doc Date"):
            out.setdefault(stage, stage)
    return out


def map_stage(label: Column | str, mapping: Mapping[str, str]) -> Column:
    """Stage of a raw label via a literal map; NULL when unmapped."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, _col(label))


__all__ = [
    "ADMIN_DISPO_PATTERNS", "CONTACT_TYPE_RULES", "ROLE_RULES", "SALE_LABEL", "SENTIMENT_RULES",
    "STAGES", "TERMINAL_CODES", "brand", "classify", "dispo_contact_type", "dispo_role",
    "dispo_sentiment", "is_admin_dispo", "lead_medium", "lead_source",
    "map_stage", "stage_label_map",
]
