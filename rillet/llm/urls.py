"""URL filter: fixed rules, and a tree of path templates learned from labelled pages.

Each host has a tree of path segments.  Segments with digits become a
wildcard, and so do branches whose share of good pages does not differ from
that of their parent by more than chance would explain.  A template's purity
is its share of good pages, smoothed towards its parent's; pages of templates
with a low purity are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.storage import settled

#: Verdict, host (and all its subdomains) and beginning of the path; the longest rule that fits wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
LEVELS = 4  # of the tree between two writes to shared storage, which keep plans short
ANY = "*"


def host_of(url: str = "url") -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case (ASCII); else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Rule (like ``net/es/``) and verdict for the columns ``host`` and ``path``; null where no rule fits."""
    rule = verdict = None
    for kind, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, host + path) if rule is None else rule.when(fits, host + path)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def segments() -> Column:
    """The segments of ``path``, those with digits as wildcards."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), ANY).otherwise(s))


def templates(pages: DataFrame, prior: float = 5.0, differs: float = 2.5) -> DataFrame:
    """``template`` and ``purity`` for each ``host`` and ``segments`` of ``pages``.

    ``good`` and ``bad`` are 1 on pages with that label and else 0.  ``prior``
    is how many pages the parent's purity counts for; ``differs`` is how many
    standard errors part a branch from its parent.  The tree is as deep as the
    deepest labelled path: below that, nothing tells branches apart.
    """
    # from here on the work is on distinct paths, not pages
    paths = settled(pages.groupBy("host", "segments").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-paths")
    deep = F.max(F.when(F.col("good") + F.col("bad") > 0, F.size("segments")))
    everywhere, deepest = paths.agg((F.sum("good") + 1) / (F.sum("good") + F.sum("bad") + 2), F.coalesce(deep, F.lit(0))).first()
    paths = paths.withColumns({"template": F.lit(""), "purity": F.lit(0.5 if everywhere is None else float(everywhere))})
    for depth in range(deepest + 1):
        if depth:
            step = F.get("segments", F.lit(depth - 1))
            child = _counts(paths.withColumn("step", step), ["host", "template", "step"])
            error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.greatest(F.col("n"), F.lit(1)))
            apart = (F.abs(F.col("g") / F.greatest(F.col("n"), F.lit(1)) - F.col("purity")) > differs * error) & (F.col("n") >= prior)
            name = F.when(F.col("step").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.when(apart, F.col("step")).otherwise(ANY)))
            paths = child.withColumn("template", name)
        node = _counts(paths, ["host", "template"])
        smoothed = (F.col("g") + prior * F.col("purity")) / (F.col("n") + prior)
        paths = node.withColumn("purity", F.when(F.size("segments") >= depth, smoothed).otherwise(F.col("purity"))).drop("g", "n", "step")
        if depth and depth % LEVELS == 0:
            paths = settled(paths, "url-levels")
    below = F.repeat(F.lit(f"/{ANY}"), F.greatest(F.size("segments") - deepest, F.lit(0)))
    return paths.select("host", "segments", F.concat("template", below).alias("template"), "purity")


def _counts(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Add the good pages ``g`` and the labelled pages ``n`` of each node."""
    node = Window.partitionBy(*keys)
    return paths.withColumns({"g": F.sum("good").over(node), "n": F.sum(F.col("good") + F.col("bad")).over(node)})


def judge_urls(pages: DataFrame, labels: DataFrame, keep: list[str], url: str = "url", rules: list[tuple[str, str, str]] | None = None, purest: float = 0.5) -> DataFrame:
    """The columns ``keep`` as the struct ``row``, with ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    ``labels`` holds ``url`` and ``good`` (boolean) of some pages.  A url that is null or has no
    ``://`` has an empty host and path and counts as a host of its own.
    """
    def parsed(rows: DataFrame, *more: Column) -> DataFrame:
        return rows.select(host_of(url).alias("host"), path_of(url).alias("path"), *more).withColumn("segments", segments())

    rows = parsed(pages, F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    known = parsed(labels.withColumnRenamed("url", url), F.col("good").cast("int").alias("good"), (~F.col("good")).cast("int").alias("bad"))
    zero = F.lit(0)
    learned = templates(known.select("host", "segments", "good", "bad").union(rows.select("host", "segments", zero, zero)))
    rule, verdict = longest_rule(RULES if rules is None else rules)
    by_template = F.when(F.col("purity") < purest, "block").otherwise("allow")
    return rows.join(learned, ["host", "segments"]).select("row", "host", "path", rule.alias("rule"), "template", "purity", F.coalesce(verdict, by_template).alias("verdict"))


def labelled_urls(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``good`` of pages whose whole headline begins labelled texts, most of them fine and not toxic."""
    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(text, r"\s+", " "))

    headline = F.replace(F.regexp_extract("html", r"(?is)<h1[^>]*>(.*?)</h1>", 1), F.lit("&amp;"), F.lit("&"))
    headlines = pages.select("url", plain(headline).alias("opening")).where("opening <> ''")
    # an equality join for each length that headlines have, all in one
    lengths = headlines.select(F.length("opening").alias("length")).distinct()
    longest = lengths.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]
    texts = docs.select("doc_id", F.left(plain(F.col("text")), F.lit(longest)).alias("text")).join(labels, "doc_id")
    openings = texts.join(F.broadcast(lengths), F.length("text") >= F.col("length")).select("quality", "toxic", F.left("text", "length").alias("opening"))
    fine = F.avg(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")) >= 0.5
    known = openings.groupBy("opening").agg(fine.alias("good"))
    return headlines.join(known, "opening").where("good is not null").select("url", "good")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of each row of ``pages`` may be used."""
    pages, docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pages", "documents", "labels"))
    out = judge_urls(pages, labelled_urls(pages, docs, labels), ["page_id"])
    return out.select("row.page_id", "host", "path", "rule", "verdict", "template", "purity")
