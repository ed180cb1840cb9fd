"""Personal data in text: found by pattern, confirmed by checksum, weighed by context.

Regular expressions propose spans. Validators confirm them: number ranges for
IP addresses, the Luhn sum for payment cards, the remainder by 97 for bank
accounts. Words near a span then raise its score. Emails, IP addresses, cards
and phone numbers are always reported once they are valid; bank accounts and
social security numbers only from ``MIN_SCORE`` on.

Everything is a column expression on the document's own row: no shuffle and no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm import spans

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3

# Characters of an account number, and the countries that use so many. Its length
# tells where it ends when more capitals or digits follow.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_numbers() -> str:
    """One alternative for each length, then any length for other countries."""
    known = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
        + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in IBAN_COUNTRIES.items()
    ]
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# A match starts where the last one ended or where a run of its characters
# starts; the possessive repeats keep the scan linear in very long runs.
_LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_numbers(),
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A text without this character has no such match, so the scan is skipped.
_NEEDS = {"email": "@", "phone": "+", "ssn": "-"}

# Score of a valid span before its context is read.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.3}

# Whole words, also in the plural, that make a kind likelier when they stand near it
# (English, German, French, Spanish).
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|kontakt|courriel|correo",
    "ip": "ip|address|server|host|adresse|direcci[oó]n",
    "card": "card|visa|mastercard|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|fax|telefon|appelez|llame|llamar",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social|security|tax",
}


def _digits(hit) -> F.Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _remainder_by_97(hit) -> F.Column:
    """Of an account number: its first four characters go last, letters count from 10."""
    code = F.regexp_replace(hit, r"\x20", "")
    code = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))

    def add(rest, i):
        value = F.ascii(F.substr(code, i, F.lit(1)))
        return F.when(value < 65, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add)


def _valid(kind: str, hit) -> F.Column:
    n = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return n.between(14, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return n.between(10, 15)
    if kind == "iban":
        return F.length(F.regexp_replace(hit, r"\x20", "")).between(15, 34) & (_remainder_by_97(hit) == 1)
    if kind == "ssn":
        return ~hit.rlike(r"^(000|666|9)|-00-|-0000$")
    return F.lit(True)


def _score(kind: str, match) -> F.Column:
    near = F.lower(F.concat_ws(" ", match["before"], match["after"]))
    whole = rf"(?<!\p{{L}})(?:{CONTEXT_WORDS[kind]})(?:e?s)?(?!\p{{L}})"
    return F.lit(SCORES[kind]) + F.when(near.rlike(whole), CONTEXT_BONUS).otherwise(0.0)


def _of_kind(text, kind: str) -> F.Column:
    matches = F.filter(spans.found(text, PATTERNS[kind]), lambda m: _valid(kind, m["hit"]))
    if kind not in BASE_KINDS:
        matches = F.filter(matches, lambda m: _score(kind, m) >= MIN_SCORE)
    rank = list(PATTERNS).index(kind)
    scored = F.transform(
        matches, lambda m: F.struct(spans.span(m, kind, rank).alias("span"), _score(kind, m).alias("score"))
    )
    if kind in _NEEDS:
        scored = F.when(F.contains(text, F.lit(_NEEDS[kind])), scored)
    return F.coalesce(scored, F.array().cast(f"array<struct<span:{spans.SPANS[6:-1]},score:double>>"))


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """``docs`` with ``out_col``: an array of (span, score), for all kinds.

    NULL and empty texts have none. Rows are independent, so NULLs, repeats
    and other columns do not matter; ``out_col`` must not be taken.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.withColumn(out_col, F.concat(*[_of_kind(text, kind) for kind in PATTERNS]))


def _masked(text, found) -> F.Column:
    """``text`` with each span of ``found`` replaced by its kind in brackets.
    Of overlapping spans the first is named and what the others add is dropped.

    The text is cut as 32-bit characters, whose places are known without a scan."""

    def cut(wide, start, length):
        # Decoding takes off an opening mark, so the piece gets one of its own.
        piece = F.concat(F.unhex(F.lit("0000FEFF")), F.substr(wide, 4 * start + 1, 4 * F.greatest(length, F.lit(0))))
        return F.decode(piece, "UTF-32")

    def replaced(wide, spans_found, ends):
        before = F.concat(F.array(F.lit(0)), ends)
        parts = F.transform(
            F.arrays_zip(spans_found.alias("span"), F.slice(before, 1, F.size(ends)).alias("end")),
            lambda one: F.concat(
                cut(wide, one["end"], one["span"]["start"] - one["end"]),
                F.when(
                    one["span"]["start"] >= one["end"], F.concat(F.lit("["), F.upper(one["span"]["kind"]), F.lit("]"))
                ).otherwise(""),
            ),
        )
        last = F.element_at(ends, -1)
        return F.concat(F.array_join(parts, ""), cut(wide, last, F.length(text) - last))

    def with_ends(wide, spans_found):
        ends = spans.running(F.transform(spans_found, lambda s: s["end"]), F.greatest)
        return spans.bound(ends, lambda known: replaced(wide, spans_found, known))

    ordered = F.array_sort(F.transform(found, lambda one: one["span"]))
    return spans.bound(
        F.encode(text, "UTF-32"), lambda wide: spans.bound(ordered, lambda spans_found: with_ends(wide, spans_found))
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its
    kind, as in ``[EMAIL]``. A NULL text stays NULL; other columns stay as they are."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    found = find_personal_data(row, out_col="found")
    text = F.when(F.size("found") > 0, _masked(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.select(*columns)
