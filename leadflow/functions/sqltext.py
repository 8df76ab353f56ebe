"""DuckDB SQL fragments mirroring the column cleaners.

These build the independent reference SQL that the tests run in DuckDB
against the same Parquet tables, to cross-check the Spark jobs. They are
text only and never run on Spark.
"""

from __future__ import annotations

from collections.abc import Sequence


def q(s: str) -> str:
    """SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def ymd(c: str) -> str:
    h = f"substr({c}, 1, 8)"
    return f"(CASE WHEN regexp_full_match({h}, '[0-9]{{8}}') THEN try_strptime({h}, '%Y%m%d')::DATE END)"


def email(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9.-]+') "
        f"THEN lower({c}) END)"
    )


def phone(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '(\\+[0-9]{{1,2}}\\s)?\\(?[0-9]{{3}}\\)?[\\s.-]?[0-9]{{3}}[\\s.-]?[0-9]{{4}}') "
        f"THEN regexp_replace({c}, '[^0-9]', '', 'g') END)"
    )


def title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({c}), '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda x: upper(x[1]) || x[2:]), '')"
    )


def person_name(c: str) -> str:
    text = f"regexp_replace(regexp_replace(trim({c}), '(?s)\\(.*\\)', ''), '[^a-zA-Z0-9 -]', '', 'g')"
    toks = f"list_filter(string_split({text}, ' '), lambda t: t <> '')"
    pick = (
        f"(CASE len({toks}) WHEN 0 THEN NULL WHEN 1 THEN {toks}[1] "
        f"ELSE {toks}[1] || ' ' || {toks}[len({toks})] END)"
    )
    return f"coalesce({title(pick)}, 'there')"


def first_tok(c: str) -> str:
    return f"split_part({c}, ' ', 1)"


def rest_tok(c: str) -> str:
    return f"(CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, strpos({c}, ' ') + 1) END)"


def code(c: str) -> str:
    return f"nullif(trim(split_part({c}, '-', 1)), '')"


def blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '\\s*'))"


def present(c: str) -> str:
    return f"(NOT {blank(c)})"


def contains_any(c: str, words: Sequence[str]) -> str:
    return "(" + " OR ".join(f"contains({c}, {q(w)})" for w in words) + ")"


def classify(c: str, rules, default: str) -> str:
    parts = [f"WHEN {contains_any(c, words)} THEN {q(label)}" for label, words in rules]
    return f"(CASE WHEN {c} IS NULL THEN NULL " + " ".join(parts) + f" ELSE {q(default)} END)"


def campaign_tag(c: str) -> str:
    return f"(CASE WHEN NOT regexp_full_match({c}, '[0-9]*') THEN lower({c}) END)"


def flag(c: str) -> str:
    return f"(CASE WHEN {c} IN ('0', '0.0') THEN 0 WHEN {c} IN ('1', '1.0') THEN 1 END)"
