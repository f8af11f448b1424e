"""Secrets in documents, told apart by who else holds them.

Three patterns find credentials. Their values are counted over the whole corpus by distinct
repositories and owners: a value that several owners hold, or one owner in many places, is a copied
example; one that a single owner holds in few and that looks random may be live. Bare strings equal to such a value are found as
well, also after a name and '=' or next to punctuation. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import whole_text, written

ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: kind, pattern. Runs shorter than the least length match nowhere else, so it is in the pattern.
KINDS = (("assign", ASSIGN), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}"))
#: Whole runs of at least 12 characters with a digit.
BARE = "(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_.=-]{12,}+"
LEAST_BARE = 12
#: Signs that may belong to the sentence around a value; values are compared without them at the ends.
MARKS = "+/_.=-"
LEAST_ASSIGNED = 6
#: A value held by more owners, or in more repositories, is a copied example.
OWNERS, REPOSITORIES = 1, 20
#: Matches whose places are added up together.
RUN = 128


def _bare_values(run: Column, order: int) -> Column:
    """Spans of what a bare run may hold: itself and what follows each '=', without outer marks."""
    body = F.rtrim(run["found"], F.lit(MARKS))
    end = run["start"] + F.length(body)
    tails = F.transform(F.sequence(F.lit(1), F.size(F.split(body, "="))), lambda k: F.ltrim(
        F.call_function("substring_index", body, F.lit("="), -k), F.lit(MARKS)))
    fit = F.filter(F.array_distinct(tails), lambda v: (F.length(v) >= LEAST_BARE) & v.rlike("[0-9]"))
    return F.transform(fit, lambda v: F.struct(
        (end - F.length(v)).alias("start"), F.lit(order).alias("order"), end.alias("end"),
        F.lit("bare").alias("kind"), v.alias("value")))


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the gap before it; null for texts without any."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))
    return F.when(text.rlike(pattern), F.filter(both, lambda x: x["found"].isNotNull()))


def _placed(matches: Column) -> Column:
    """Matches with their places in code points, from the lengths of matches and gaps.

    Places are added up in runs of matches, as every addition copies the places before it.
    """
    spans = "array<struct<start:int,end:int,found:string>>"

    def walk(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), F.array().cast(spans).alias("spans")), lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"),
                x["found"].alias("found")))).alias("spans")))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / RUN).cast("int")),
                       lambda k: F.slice(matches, k * RUN + 1, F.lit(RUN)))
    start = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")))
    walked = F.aggregate(runs, start, lambda done, run: F.concat(done, F.array(walk(run, F.element_at(done, -1)["at"]))))
    return F.when(matches.isNotNull(), F.flatten(F.transform(walked, lambda w: w["spans"])))


def _spans(placed: Column, kind: str, order: int, pattern: str) -> Column:
    """Placed matches with their kind and value."""
    if kind == "bare":
        return F.flatten(F.transform(placed, lambda s: _bare_values(s, order)))
    value = (lambda m: F.regexp_extract(m, pattern, 1)) if kind == "assign" else (lambda m: m)
    spans = F.transform(placed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), value(s["found"]).alias("value")))
    return F.filter(spans, lambda s: F.length(s["value"]) >= LEAST_ASSIGNED) if kind == "assign" else spans


def _copied() -> Column:
    return (F.col("owners") > OWNERS) | (F.col("repositories") > REPOSITORIES)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Spans of credentials in every text, and how far their values are spread.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the three patterns' spans as
    kind:start:end), spans (these and the bare copies of live-looking values), n_live and
    n_copied (spans whose value looks live, or is a copied example). ``owner`` and ``repository`` name the
    columns that tell who holds a document and where; null counts as one of each. Null and empty texts have no spans; repeated rows
    come back each, and count as one repository; an empty table gives an empty result.
    """
    kinds = [(k, kind, pattern) for k, (kind, pattern) in enumerate((*KINDS, ("bare", BARE)))]
    places = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), whole_text().alias("text"))
    found = places.select("row", "doc_id", "owner", "repository",
                          *(_matches(F.col("text"), pattern).alias(kind) for _, kind, pattern in kinds))
    spans = (F.coalesce(_spans(_placed(F.col(kind)), kind, k, pattern), F.array()) for k, kind, pattern in kinds)
    rows = written(found.select("row", "doc_id", "owner", "repository", F.concat(*spans).alias("spans")), "secrets")
    inner = F.btrim("span.value", F.lit(MARKS))
    each = (rows.select("row", "doc_id", "owner", "repository", F.explode("spans").alias("span"))
            .withColumn("plain", F.when(F.length(inner) >= LEAST_ASSIGNED, inner).otherwise(F.col("span.value")))
            .withColumn("value", F.sha2("plain", 256)))
    base = F.col("span.kind") != "bare"
    spread = (each.groupBy("value", "owner", "repository").agg(
                  F.max(base).alias("base"), F.max(F.col("plain").rlike("[0-9]")
                                                   & F.col("plain").rlike("[A-Za-z]")
                                                   & (F.length("plain") >= LEAST_BARE)).alias("random"))
              .groupBy("value", "owner").agg(F.max("base").alias("base"), F.max("random").alias("random"),
                                             F.count("*").alias("repositories"))
              .groupBy("value").agg(F.max("base").alias("base"), F.max("random").alias("random"),
                                    F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
              .filter("base").select("value", (F.col("random") & ~_copied()).alias("live"), _copied().alias("copied")))
    # Bare values of one run end together; the longest known one counts.
    judged = (each.join(spread, "value").filter(base | F.col("live"))
              .groupBy("row", "span.order", "span.end").agg(F.min(F.struct(
                  "span.start", "span.order", "span.end", "span.kind", "live", "copied")).alias("span"))
              .groupBy("row").agg(F.collect_list("span").alias("found")))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    firm = F.filter("found", lambda s: s["kind"] != "bare")
    free = F.filter("found", lambda s: (s["kind"] != "bare") | ~F.exists(
        F.filter("found", lambda b: b["kind"] != "bare"),
        lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (rows.select("row", "doc_id").join(judged, "row", "left")
            .withColumn("found", F.coalesce("found", F.array()))
            .select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, _ in KINDS),
                    F.sha2(_listed(firm).cast("binary"), 256).alias("base_sha256"),
                    _listed(free).alias("spans"),
                    F.size(F.filter(free, lambda s: s["live"])).cast("long").alias("n_live"),
                    F.size(F.filter(free, lambda s: s["copied"])).cast("long").alias("n_copied")))
