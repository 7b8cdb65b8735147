"""Personal data in texts, found with built-in Spark functions only.

Regular expressions propose spans, checks confirm them (number ranges, the Luhn sum of
card numbers, the mod-97 sum of bank account numbers), and words nearby adjust each
span's score. E-mail addresses, IP addresses, card numbers and international phone
numbers count whatever their score; the weaker patterns need a word that names them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count, other spans of its kind left out.
CONTEXT_CHARS = 40
#: What stands between the items of a list; these share the words around the list.
LIST_GAP = r"^\P{L}*(?:(?:and|or)\P{L}+)?$"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number passes the mod-97 check."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


#: Countries by the length of their bank account numbers, country code included.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
#: The length tells where a number ends when capitals or digits follow it after a space.
ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}+" for n, codes in ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``needs_context``: counts only with a context word near it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    needs_context: bool = False


#: The patterns never step back once a run is read and start only where a run starts, so
#: the time to scan a text is in proportion to its length.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:(?:^|\.)0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?=\.|$)){4}$"),
        "ip|address|host|server",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        lambda m: luhn_valid(_digits(m)),
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        "phone|call|tel|fax|mobile",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])",
        mod97_valid,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        "ssn|social security",
        needs_context=True,
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _near_context(gaps: Column, context: str, after: bool) -> Column:
    """For each of the gaps between spans, whether a context word stands shortly before its end.

    ``after``: the gaps come in reverse order, and the word stands shortly after their start.
    """
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<boolean>").alias("named"))

    def step(state: Column, gap: Column) -> Column:
        joined = F.concat(gap, F.lit(" "), state["text"]) if after else F.concat(state["text"], F.lit(" "), gap)
        cut = F.left(joined, F.lit(CONTEXT_CHARS)) if after else F.right(joined, F.lit(CONTEXT_CHARS))
        in_list = (F.length(gap) <= CONTEXT_CHARS) & F.lower(gap).rlike(LIST_GAP)
        named = F.when(in_list & (F.size(state["named"]) > 0), F.element_at(state["named"], -1)).otherwise(F.lower(cut).rlike(rf"\b(?:{context})"))
        return F.struct(F.when(in_list, state["text"]).otherwise(cut).alias("text"), F.array_append(state["named"], named).alias("named"))

    return F.aggregate(gaps, start, step, lambda state: state["named"])


def _spans(text: Column, found: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind from its matches: kind, start, end (code points) and score.

    The text between the matches gives their places, summed up in one pass.
    """
    gaps = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string,named:boolean>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        span = F.struct(begin.alias("start"), pair["value"].alias("value"), (pair["before"] | pair["after"]).alias("named"))
        return F.struct((begin + F.length(pair["value"])).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def placed_in(gaps: Column) -> Column:
        leading = F.slice(gaps, F.lit(1), F.size(found))
        before = _near_context(leading, kind.context, after=False)
        after = F.reverse(_near_context(F.reverse(F.slice(gaps, F.lit(2), F.size(found))), kind.context, after=True))
        pairs = F.arrays_zip(leading.alias("gap"), found.alias("value"), before.alias("before"), after.alias("after"))
        return F.aggregate(pairs, start, step, lambda state: state["spans"])

    # The one-element array binds the gaps, so that the text is split once.
    placed = F.get(F.transform(F.array(gaps), placed_in), F.lit(0))

    confirmed = F.filter(placed, lambda s: kind.valid(s["value"]) & (s["named"] if kind.needs_context else F.lit(True)))
    return F.transform(
        confirmed,
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            (s["start"] + F.length(s["value"])).alias("end"),
            F.when(s["named"], F.lit(0.95)).otherwise(F.lit(0.7)).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each document: doc_id and spans, by kind and then by start.

    A span holds kind, start, end (code points, end exclusive) and score (0.95 with a
    context word shortly before or after it, else 0.7). Null and empty texts have no spans; every
    row is answered, repeated ones too; extra columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("*", *(F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = [F.when(F.size(k.name) > 0, _spans(F.col("text"), F.col(k.name), k)).otherwise(none) for k in KINDS]
    return matched.select("doc_id", F.concat(*spans).alias("spans"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def span_summary(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans that ``find_personal_data`` returns.

    doc_id; n_email, n_ip, n_card, n_phone; base_sha256 of those spans written as
    ``kind:start:end`` with commas between; spans: all kinds written likewise.
    """
    counts = [F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.sha2(_written(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, _written(F.col("spans")).alias("spans"))
