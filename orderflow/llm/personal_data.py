"""Finding and masking personal data with built-in functions only.

Exact patterns find addresses, cards and phone numbers in their usual forms.  Other text that merely looks like such data is judged by weak
supervision: several labelers vote on each candidate, or abstain; expectation-maximisation over the counts of vote patterns estimates how far
to trust each labeler; and a logistic classifier, trained on the resulting probabilities, decides which candidates are personal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log, prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What exact patterns find.  A match can only begin where a run of its characters does, or where the last match ended, which the
#: look-behinds state; with the possessive repeats, time stays in proportion to the text even in very long runs.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms: spelled-out mail addresses, numbers in groups, and titled names.
CANDIDATE_PATTERNS = {
    "mail_like": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\((?i:at)\)|\[(?i:at)\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\(\[](?i:dot)[\)\]]\x20?)[A-Za-z0-9-]++)++",
    "number_like": r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[\x20./-][0-9]{2,4}){2,4}(?![0-9A-Za-z])",
    "name_like": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
}
#: Texts of which every match holds one: a plain search for them spares most texts the pattern.
_MANDATORY = {
    "email": ("@",), "phone": ("+",), "mail_like": ("@", "(at)", "[at]", "(AT)", "[AT]", "(At)", "[At]", "(aT)", "[aT]"),
    "name_like": ("Mr", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr"),
}
#: Widely used mail services, and frequent given names in English, French, German and Spanish.
MAIL_SERVICES = "gmail outlook hotmail yahoo icloud proton gmx web aol"
GIVEN_NAMES = "James Mary John Linda Robert Anna Peter Maria Thomas Laura Jean Marie Pierre Claire Hans Ursula Klaus Petra Jose Carmen Juan Ana"
_PERSONAL_CONTEXT = r"(?i)\b(?:phone|tel|telefon|call|mobile|fax|e-?mail|contact|passport|iban|account|card|ssn|born|named?)\b"
_OTHER_CONTEXT = r"(?i)\b(?:version|isbn|issn|invoice|order|page|section|chapter|price|total|figure|table|since|until)\b"
_CANDIDATES = [f"_{k}" for k in CANDIDATE_PATTERNS]
_CONTEXT_CHARS = 40
_ROUNDS = 30
_BLOCK = 64
_SPANS = "array<struct<start:bigint,end:bigint,match:string,before:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    backwards = F.reverse(_digits(match))
    doubled = F.transform(
        F.sequence(F.lit(1), F.length(backwards)), lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & _passes_luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _may_hold(kind: str, text: Column) -> Column:
    """Whether a plain search finds what every match of the kind holds."""
    return reduce(lambda a, b: a | b, (F.contains(text, F.lit(x)) for x in _MANDATORY[kind])) if kind in _MANDATORY else text.rlike("[0-9]")


def _with_matches(documents: DataFrame, patterns: dict[str, str], text: str = "text") -> DataFrame:
    """``documents`` with an array of (start, end, match, before) for each pattern, named ``_<its name>``; ``before`` is the text just before.

    Offsets are in code points, end exclusive.  Each text is searched once, and split only if something was found.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = documents.withColumns({
        f"_m_{k}": F.when(_may_hold(k, body), F.regexp_extract_all(body, F.lit(p), F.lit(0))).otherwise(F.array().cast("array<string>")) for k, p in patterns.items()
    })
    cut = found.withColumns({f"_p_{k}": F.when(F.size(f"_m_{k}") > 0, F.split(body, p, -1)) for k, p in patterns.items()})

    def located(k: str) -> Column:
        pieces, matches = F.col(f"_p_{k}"), F.col(f"_m_{k}")

        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(matches, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(matches, i).alias("match"), F.right(F.get(pieces, i), F.lit(_CONTEXT_CHARS)).alias("before"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        def block(done: Column, first: Column) -> Column:  # appending copies an array, so arrays are kept short
            within = F.sequence(first, F.least(first + _BLOCK, F.size(matches)) - 1)
            spans = F.aggregate(within, F.struct(done["at"].alias("at"), none.alias("spans")), step)
            return F.struct(spans["at"].alias("at"), F.concat(done["blocks"], F.array(spans["spans"])).alias("blocks"))

        none = F.array().cast(_SPANS)
        nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        firsts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(_BLOCK))
        return F.when(pieces.isNotNull(), F.aggregate(firsts, nothing, block, lambda done: F.flatten(done["blocks"]))).otherwise(none)

    return cut.withColumns({f"_{k}": located(k) for k in patterns}).drop(*(f"_{x}_{k}" for k in patterns for x in "mp"))


def _rewritten(documents: DataFrame, text: str, patterns: dict[str, str], new: Callable[[str, Column, Column], Column]) -> DataFrame:
    """``documents`` with each match in column ``text`` replaced by ``new`` of its kind, itself and the text before it, one pattern after another."""
    for k, p in patterns.items():
        found = documents.withColumn("_m", F.when(_may_hold(k, F.col(text)), F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0))))
        found = found.withColumn("_p", F.when(F.size("_m") > 0, F.split(F.col(text), p, -1)))
        parts = F.zip_with("_p", "_m", lambda piece, match: F.concat(piece, F.when(match.isNull(), F.lit("")).otherwise(new(k, match, piece))))
        documents = found.withColumn(text, F.when(F.col("_p").isNotNull(), F.array_join(parts, "")).otherwise(F.col(text))).drop("_m", "_p")
    return documents


def _votes(c: Column, names: str) -> list[Column]:
    """Each labeler's vote on a candidate: 1 personal, 0 not, -1 no opinion.  ``names`` lists given names, separated by spaces."""
    digits, mail = F.length(_digits(c["match"])), c["match"].rlike(r"(?i)@|[\(\[]at[\)\]]")
    return [
        F.when(mail | c["match"].rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1).when(c["match"].rlike(r"^[0-9]{2,4}([./-])[0-9]{2}\1[0-9]{2,4}$"), 0).otherwise(-1),
        F.when(mail | (digits == 0), -1).when(digits.between(9, 15), 1).otherwise(0),
        F.when(c["match"].rlike(rf"(?i)[@\)\]]\x20?(?:{'|'.join(MAIL_SERVICES.split())})\b"), 1).when(c["match"].rlike(rf"\x20(?:{'|'.join(names.split())})\b"), 1).otherwise(-1),
        F.when(c["before"].rlike(_PERSONAL_CONTEXT), 1).when(c["before"].rlike(_OTHER_CONTEXT), 0).otherwise(-1),
    ]


def _shape(c: Column) -> list[Column]:
    """What the classifier sees besides the votes."""
    return [c["match"].contains("@").cast("int"), F.least(F.length(_digits(c["match"])), F.lit(16)), F.least(F.size(F.split(c["match"], " ")), F.lit(6))]


def _features(c: Column, names: str) -> Column:
    return F.array(*(F.when(v == side, 1.0).otherwise(0.0) for v in _votes(c, names) for side in (0, 1)), *(x.cast("double") for x in _shape(c)))


def vote_probabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely a candidate with each pattern of votes is personal.

    Expectation-maximisation for two classes: the prior and each labeler's rates of voting 1, 0 and -1 in either class, starting from the
    majority vote.  Rates are smoothed by one vote, so that none becomes certain.
    """
    sure = {v: 0.5 + 0.4 * ((s > 0) - (s < 0)) for v in counts for s in [sum(1 if x == 1 else -1 if x == 0 else 0 for x in v)]}
    total = sum(counts.values())
    for _ in range(_ROUNDS):
        prior = (1 + sum(n * sure[v] for v, n in counts.items())) / (2 + total)
        rate = {}
        for side in (0, 1):
            weight = {v: n * (sure[v] if side else 1 - sure[v]) for v, n in counts.items()}
            for k in range(len(next(iter(counts)))):
                for vote in (-1, 0, 1):
                    rate[side, k, vote] = (1 + sum(w for v, w in weight.items() if v[k] == vote)) / (3 + sum(weight.values()))
        for v in counts:
            yes, no = (p * prod(rate[side, k, x] for k, x in enumerate(v)) for side, p in ((1, prior), (0, 1 - prior)))
            sure[v] = yes / (yes + no)
    return sure


def train_span_classifier(documents: DataFrame, names: str = GIVEN_NAMES) -> list[float]:
    """Weights, and last the bias, of the classifier for candidates, learned from the votes on all ``documents``; empty without candidates.

    Only counts of equal votes and shapes leave the cluster: some thousands of rows at most, whatever the number of documents.
    """
    seen = _with_matches(documents.select("text"), CANDIDATE_PATTERNS).select(F.explode(F.concat(*_CANDIDATES)).alias("c"))
    kinds = seen.select(F.array(*_votes(F.col("c"), names)).alias("votes"), _features(F.col("c"), names).alias("features")).groupBy("votes", "features").count().collect()
    if not kinds:
        return []
    counts: dict[tuple[int, ...], int] = {}
    for row in kinds:
        counts[tuple(row["votes"])] = counts.get(tuple(row["votes"]), 0) + row["count"]
    sure = vote_probabilities(counts)
    rows = [(row["features"], label, row["count"] * p) for row in kinds for label, p in ((1.0, sure[tuple(row["votes"])]), (0.0, 1 - sure[tuple(row["votes"])]))]
    table = documents.sparkSession.createDataFrame(rows, "features array<double>, label double, weight double")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(table.select(array_to_vector("features").alias("features"), "label", "weight").coalesce(1))
    return [*map(float, fitted.coefficients), float(fitted.intercept)]


def _is_personal(classifier: list[float], least: float, names: str) -> Callable[[Column], Column]:
    """Whether a candidate has at least the probability ``least``."""

    def judge(s: Column) -> Column:
        margin = F.aggregate(F.zip_with(_features(s, names), F.lit(classifier[:-1]), lambda x, w: x * w), F.lit(classifier[-1]), lambda total, x: total + x)
        return margin >= log(least / (1 - least))

    return judge


def find_personal_data(documents: DataFrame, classifier: list[float], least: float = 0.9, text: str = "text", names: str = GIVEN_NAMES) -> DataFrame:
    """``documents`` with ``personal``: array of (kind, start, end), by kind in the order of BASE_PATTERNS, then start.

    Candidates in the text outside these spans that the ``classifier`` gives a probability of at least ``least`` come last, as kind ``other``.
    A null or empty text has no spans.  A column ``personal`` of the input is replaced; names beginning with an underscore are reserved.
    """
    found = _with_matches(documents, BASE_PATTERNS, text)
    of_kind = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    sound = lambda kind: lambda s: _is_valid(kind, s["match"])
    based = found.withColumn("personal", F.concat(*(of_kind(k, F.filter(f"_{k}", sound(k))) for k in BASE_PATTERNS))).drop(*(f"_{k}" for k in BASE_PATTERNS))
    if not classifier:
        return based
    # Exact finds are blanked at their length first, so candidates keep their offsets and never overlap them.
    blank = lambda kind, match, _: F.when(_is_valid(kind, match), F.repeat(F.lit("\u0001"), F.length(match))).otherwise(match)
    held = _with_matches(_rewritten(based.withColumn("_open", F.col(f"`{text}`")), "_open", BASE_PATTERNS, blank), CANDIDATE_PATTERNS, "_open")
    judged = F.filter(F.array_sort(F.concat(*_CANDIDATES)), _is_personal(classifier, least, names))
    return held.withColumn("personal", F.concat("personal", of_kind("other", judged))).drop("_open", *_CANDIDATES)


def mask_personal_data(documents: DataFrame, classifier: list[float], least: float = 0.9, text: str = "text", names: str = GIVEN_NAMES) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in angle brackets, the exact kinds first; a null text stays null."""
    tag = lambda kind, match, _: F.when(_is_valid(kind, match), F.lit(f"<{kind}>")).otherwise(match)
    done = _rewritten(documents, text, BASE_PATTERNS, tag)
    if not classifier:
        return done
    judge = _is_personal(classifier, least, names)
    span = lambda match, before: F.struct(match.alias("match"), F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"))
    return _rewritten(done, text, CANDIDATE_PATTERNS, lambda _, match, before: F.when(judge(span(match, before)), F.lit("<other>")).otherwise(match))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the exact kinds, and all spans as ``kind:start:end``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, train_span_classifier(documents))
    base = F.filter("personal", lambda s: s["kind"] != "other")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    return found.select(
        "doc_id", *(F.size(F.filter("personal", of_kind(k))).cast("bigint").alias(f"n_{k}") for k in BASE_PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"),
    )
