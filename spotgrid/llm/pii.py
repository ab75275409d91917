"""Personal data in texts: regular expressions propose spans, checks confirm them.

Each kind has a pattern and a test of the matched text: octets up to 255, the Luhn sum of card
numbers, the mod-97 remainder of bank account numbers (IBAN), the number of digits of phones. A
span's score starts from its kind and rises if a word such as "call" or "account" is near.
E-mail addresses, IP addresses, cards and international phone numbers that pass their tests always
count. IBANs count as well, and phone numbers without a country code only if such a word is near.

A pattern's matches and the text between them give all places: ``split`` returns what lies
between, so adding up lengths gives every start. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import running

LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _iban(text: Column) -> Column:
    """The country and check digits go last, letters count 10 to 35, and the number modulo 97 is 1."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    return F.length(plain).between(15, 34) & (
        F.aggregate(
            turned,
            F.lit(0),
            lambda rest, sign: F.when(sign.rlike("[0-9]"), (rest * 10 + F.ascii(sign) - 48) % 97)
            .when(sign.rlike("[A-Z]"), (rest * 100 + F.ascii(sign) - 55) % 97)
            .otherwise(rest),
        )
        == 1
    )


class Kind(NamedTuple):
    """A kind of personal data. Texts without ``mark`` are not searched."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    mark: str = ""


# A match may begin where the last one ended (\G) or where no longer run of the same characters
# would begin earlier; this and possessive repeats keep the search linear on long runs.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: F.lit(True),
        0.9,
        "mail|contact|write",
        "@",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$"),
        0.6,
        "address|server|host|login",
    ),
    # Only whole runs of 16 to 19 digits, so that a table of numbers isn't listed first.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        _card,
        0.9,
        "card|credit|payment|visa",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: F.length(_digits(text)).between(8, 15),
        0.7,
        "phone|tel|call|mobile|fax",
        "+",
    ),
    Kind(
        "iban",
        # In groups of four, the last of which may be shorter; or without spaces.
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Za-z0-9])",
        _iban,
        0.9,
        "account|iban|bank|transfer",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9(+]|[0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
        lambda text: F.lit(True),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
)
#: The kinds that count whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")

def _places(between: Column, matches: Column) -> Column:
    """Start, end and text of each match and the characters before it, from the texts between them."""
    pairs = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda m, b: F.struct(m.alias("match"), b.alias("between")))

    def place(last: Column, pair: Column) -> Column:
        start = last["end"] + F.char_length(pair["between"])
        before = F.right(F.concat(F.right(last["before"], F.lit(CONTEXT_CHARS)), F.right(last["match"], F.lit(CONTEXT_CHARS)), pair["between"]), F.lit(CONTEXT_CHARS))
        return F.struct(
            start.alias("start"), (start + F.char_length(pair["match"])).alias("end"), pair["match"].alias("match"), before.alias("before")
        )

    none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("match"), F.lit("").alias("before"))
    return F.slice(running(pairs, none, place), 2, F.size(matches))


def find_personal_data(texts: DataFrame) -> DataFrame:
    """``texts`` with a column ``pii`` in place of any such: an array of ``kind``, ``start``,
    ``end`` (code points, end exclusive), ``match`` and ``score``, by kind as in ``KINDS``, then start.

    Null and empty texts have an empty array. Every row keeps its place, repeated ones too.
    """
    text = F.col("text")
    matches = {
        f"_{k.name}": F.when(F.contains(text, F.lit(k.mark)) if k.mark else F.lit(True), F.regexp_extract_all(text, F.lit(k.pattern), 0))
        for k in KINDS
    }
    found = texts.withColumns(matches)
    found = found.withColumns(
        {
            f"_{k.name}": F.when(F.size(f"_{k.name}") > 0, _places(F.split(text, k.pattern, -1), F.col(f"_{k.name}")))
            for k in KINDS
        }
    )

    def scored(kind: Kind) -> Column:
        def spans(place: Column) -> Column:
            near = place["before"].rlike(f"(?i){kind.context}")
            return F.struct(
                F.lit(kind.name).alias("kind"),
                place["start"].alias("start"),
                place["end"].alias("end"),
                place["match"].alias("match"),
                F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)).alias("score"),
            )

        valid = F.filter(f"_{kind.name}", lambda place: kind.valid(place["match"]))
        every = F.transform(valid, spans)
        return every if kind.score >= LEAST_SCORE else F.filter(every, lambda span: span["score"] >= LEAST_SCORE)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string,score:double>>")
    return found.withColumn("pii", F.concat(*[F.coalesce(scored(k), none) for k in KINDS])).drop(*matches)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data each document has, and where."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("pii", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind) for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("pii", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
