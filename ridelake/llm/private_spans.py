"""Personal data and secrets in texts: strict patterns, then boosted trees for the rest.

Strict patterns with a check (digits, Luhn, number ranges) find e-mail addresses, IP
addresses, card and phone numbers; these spans always count.  Loose patterns propose
many more spans, which may overlap.  Gradient-boosted trees judge those by their format
and surroundings, and a threshold per kind, calibrated for precision, selects the ones
to add.  Everything is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.text import documents
from ridelake.session import written

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the look behind keep long runs of such characters linear.  A
# match may start in the middle of a run only where the last one ended.
STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[^\s@()\[\]]{1,64}+\s?(?:@|[(\[]at[)\]])\s?[^\s@]{3,255}",
    "phone": r"(?:(?<![0-9])|\G)\(?[0-9]{2,5}[)./\x20-]{1,2}[0-9][0-9./\x20-]{4,16}[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+",
}
KINDS = ["email", "ip", "card", "phone", "secret"]
NAMED_SECRET = r"(?i)(?:token|secret|password|passwd|key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?$"
BEFORE, AFTER = 32, 8
FEATURES = ["kind_number", "length", "digits", "letters", "capitals", "dots", "marks", "longest_word", "spaces",
            "quoted", "after_letter", "before_letter"]


def matches(text: str, kind: str, strict: bool, pattern: str) -> Column:
    """All matches of a pattern in order, each with what stands before it.

    The entry after the last match holds the rest of the text.
    """
    needed = {"email": r"@|[(\[]at[)\]]"}.get(kind, "[0-9]")

    def entry(piece: Column, match: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.char_length(piece).alias("gap"),
                        F.right(piece, F.lit(BEFORE)).alias("before"), F.left(piece, F.lit(AFTER)).alias("head"),
                        match.alias("match"))

    parts = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), entry)
    return F.when(F.col(text).rlike(needed) & F.col(text).rlike(pattern), parts)


def proposals(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered documents (``row``, ``doc_id``) and all proposed spans in them.

    A span has ``kind``, ``strict``, ``start``, ``end`` (code points, end exclusive),
    ``match``, ``before`` and ``after``.
    """
    found = {f"{kind}_{strict}": matches("text", kind, strict, pattern)
             for strict, patterns in ((True, STRICT), (False, LOOSE)) for kind, pattern in patterns.items()}
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .select("row", "doc_id", *[column.alias(name) for name, column in found.items()]), "private-proposals")
    lists = rows.select("row", F.explode(F.filter(F.array(*found), lambda a: a.isNotNull())).alias("list"))
    along = Window.partitionBy("row", "kind", "strict").orderBy("place")
    length = F.coalesce(F.char_length("match"), F.lit(0))
    spans = (lists.select("row", F.posexplode("list").alias("place", "entry")).select("row", "place", "entry.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(along))
             .withColumn("after", F.lead("head").over(along)).where("match IS NOT NULL")
             .select("row", "kind", "strict", (F.col("end") - length).alias("start"), "end", "match", "before", "after"))
    return rows.select("row", "doc_id"), spans


def passes_check() -> Column:
    """Whether a strict match is valid."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.char_length(digits)
    parts_fit = F.forall(F.split("match", r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(F.col("kind") == "ip", parts_fit)
            .when(F.col("kind") == "card", F.when(count.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
            .when(F.col("kind") == "phone", count.between(10, 15)).otherwise(True))


def with_features(spans: DataFrame) -> DataFrame:
    """Format and surroundings of each span as numbers."""
    def count(characters: str) -> Column:
        return F.char_length(F.regexp_replace("match", f"[^{characters}]", ""))

    words = F.split("match", "[^A-Za-z]+")
    columns = {
        "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), "length": F.char_length("match"),
        "digits": count("0-9"), "letters": count("A-Za-z"), "capitals": count("A-Z"), "dots": count("."),
        "marks": count("()/_+=-"), "longest_word": F.array_max(F.transform(words, F.char_length)), "spaces": count(r"\s"),
        "quoted": F.col("before").rlike("[\"'`]$").cast("int"), "after_letter": F.col("before").rlike(r"\p{L}$").cast("int"),
        "before_letter": F.coalesce(F.col("after").rlike(r"^\p{L}"), F.lit(False)).cast("int"),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spans.withColumns({name: column.cast("double") for name, column in columns.items()})).drop(*FEATURES)


def fit_span_model(candidates: DataFrame, sample_rows: int = 20_000, precision: float = 0.9,
                   seed: int = 3) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Train trees on labelled candidates and calibrate a threshold for each kind.

    The trees grow on a sample of at most ``sample_rows`` different matches, shared out
    evenly among kinds and labels, so that neither copies nor a frequent kind fill it.
    All candidates then count for the lowest score from which on ``precision`` holds.
    Labels miss some true spans, so the real precision is higher.  A kind for which no
    score reaches it gets no threshold.  Candidates that all have one label need no trees.
    """
    different = (candidates.groupBy("kind", "label", F.xxhash64(F.lit(seed), "match").alias("order"))
                 .agg(F.min_by("features", F.xxhash64("before", "after")).alias("features")))
    place = F.row_number().over(Window.partitionBy("kind", "label").orderBy("order"))
    sample = written(different.withColumn("place", place).where(F.col("place") <= sample_rows // (2 * len(LOOSE)))
                     .select("label", "features"), "private-sample")
    model = None
    if sample.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=8, maxDepth=3, minInstancesPerNode=50, seed=seed).fit(sample)
    step = F.floor(F.col("score") * 100).cast("int").alias("step")
    counts = (with_scores(candidates, model).groupBy("kind", step)
              .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("step")).collect())
    thresholds: dict[str, float] = {}
    for kind in KINDS:
        right = every = 0.0
        for row in (r for r in counts if r.kind == kind and r.step >= 50):
            right, every = right + row.right, every + row.all
            if right >= precision * every:
                thresholds[kind] = row.step / 100
    return model, thresholds


def with_scores(candidates: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Add ``score``: the trees' probability, or the one label that all candidates have."""
    if model is None:
        return candidates.withColumn("score", F.col("label"))
    return model.transform(candidates).withColumn("score", vector_to_array("probability")[1])


def overlapping(spans: DataFrame, strict: DataFrame) -> DataFrame:
    """Add ``known``: whether a strict span of the same row overlaps, and ``alike``: one of the same kind.

    Both are merged in text order, so a row with many spans costs no more than its sort.
    """
    along = Window.partitionBy("row").orderBy("start", "end")
    both = (spans.select("*", F.lit(False).alias("fixed"))
            .unionByName(strict.select("*", F.lit(True).alias("fixed")), allowMissingColumns=True))
    known, alike = F.lit(False), F.lit(False)
    for kind in KINDS[:4]:
        ours = F.col("fixed") & (F.col("kind") == kind)
        hit = ((F.max(F.when(ours, F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"))
               | (F.min(F.when(ours, F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing)) < F.col("end")))
        hit = F.coalesce(hit, F.lit(False))
        known, alike = known | hit, alike | (hit & (F.col("kind") == kind))
    return both.withColumn("known", known).withColumn("alike", alike).where("NOT fixed").drop("fixed")


def find_private_spans(docs: DataFrame) -> DataFrame:
    """All private spans of every text.

    Per row of ``docs``: ``doc_id`` and ``spans``, an array of (start, kind_number, end, kind,
    strict) in text order.  Null and empty texts have none.
    """
    rows, spans = proposals(docs)
    strict = spans.where(F.col("strict") & passes_check())
    plausible = (F.col("kind") != "secret") | F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Za-z]")
    loose = overlapping(spans.where(~F.col("strict") & plausible), strict)
    # Known spans teach what their kind looks like; secrets are known by the name before them.
    label = F.when(F.col("kind") == "secret", F.col("before").rlike(NAMED_SECRET)).otherwise(F.col("alike"))
    candidates = written(with_features(loose.withColumn("label", label.cast("double"))), "private-candidates")
    model, thresholds = fit_span_model(candidates)
    columns = ["row", "start", "end", "kind", "strict"]
    # A key may hold digits that pass for a card number; it is still added as a whole.
    chosen = strict.select(columns)
    if thresholds:
        least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
        added = with_scores(candidates.where("NOT known OR kind = 'secret'"), model).where(F.col("score") >= F.element_at(least, F.col("kind")))
        chosen = chosen.union(added.select(columns))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("kind_number")
    found = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", number, "end", "kind", "strict"))).alias("spans"))
    return rows.join(found, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        between = F.substring(F.col(text), (so_far.at + 1).cast("int"), F.greatest(span.start - so_far.at, F.lit(0)).cast("int"))
        return F.when(span.end <= so_far.at, so_far).otherwise(F.struct(
            F.concat(so_far.done, between, F.lit("<"), span.kind, F.lit(">")).alias("done"), span.end.alias("at")))

    return F.aggregate(spans, start, step, lambda last: F.concat(
        last.done, F.substring(F.col(text), (last.at + 1).cast("int"), F.char_length(text))))


def private_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of private data in every document."""
    found = find_private_spans(documents(spark, folder))
    strict = F.filter("spans", lambda s: s.strict)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.strict & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))
