"""Finding credentials in texts, and telling those of one owner from examples that
many copy.

Three kinds have patterns of their own: assigned values (`password = ...`), access key
ids and long hexadecimal strings. Other token-like strings are only candidates: hashes
of all candidates are counted over the corpus by distinct repositories and owners, and
a candidate that a single owner holds counts as a live credential, in however many
repositories. What several owners hold is an example that was copied. All of it is
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.session import materialize

#: kind: (pattern, group that holds the value, least length of the value)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_RUN = r"A-Za-z0-9+/_=\-"
#: Token-like strings: long runs of base64 or URL-safe characters, the user or password in
#: a URL, and parts joined by dots of which the last is long, as in JSON Web Tokens. Dots
#: around them are punctuation unless a name goes on there, as in hosts, files and mail
#: addresses.
TOKEN = "|".join((
    rf"(?:(?<![{_RUN}.@])|(?<=(?<![{_RUN}])\.)(?!/))(?:[A-Za-z0-9+_=-][A-Za-z0-9+_=.-]*\.[A-Za-z0-9+_=-]{{20,}}+(?!/)|[{_RUN}]{{20,}}+)(?![.@]\w)",
    r"(?<=[:/])(?<=://(?:[^\s/@:]{0,99}:)?)[A-Za-z0-9+_=.-]{20,}+(?=@\w)",
))
_DIGITS, _LOWER, _UPPER = "[0-9].*[0-9].*[0-9]", "[a-z]", "[A-Z]"
MASK = "[secret]"
#: Characters of a text that are masked at a time.
PART = 16384


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, rank, kind, end, hash) of the leftmost, non-overlapping matches
    whose value has at least `least` characters; positions are code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rank = [*PATTERNS, "owned"].index(kind)

    def measured(pair: Column) -> Column:
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        keep = F.length(value) >= least
        if kind == "owned":
            keep = keep & _looks_random(value)
        size = F.coalesce(F.length(pair["match"]), F.lit(0))
        return F.struct((F.length(pair["gap"]) + size).alias("step"), size.alias("size"), F.when(keep, F.sha2(value, 256)).alias("hash"))

    def span(found: Column) -> Column:
        start = found["end"] - found["pair"]["size"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), found["end"].alias("end"), found["pair"]["hash"].alias("hash"))

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: p["step"]), lambda a, b: a + b)
        return F.filter(F.arrays_zip(pairs.alias("pair"), ends.alias("end")), lambda f: f["pair"]["hash"].isNotNull())

    pairs = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), measured)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,hash:string>>")
    return F.when(text.rlike(pattern), F.transform(bound(pairs, placed), span)).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once for a row however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array of non-negative integers under an associative
    `combine`. Goes part by part, because every step of a fold copies what it has: with
    parts as long as there are parts, that is little even for very many values."""
    none, add = F.array().cast("array<int>"), lambda sums, x: F.concat(sums, F.array(combine(_last(sums), x)))

    def in_parts(values: Column) -> Column:
        part = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
        starts = F.filter(F.sequence(F.lit(0), F.size(values), part), lambda i: i < F.size(values))
        return F.transform(starts, lambda i: F.aggregate(F.slice(values, i + 1, part), none, add))

    def joined(parts: Column) -> Column:
        tops = F.aggregate(parts, none, lambda sums, p: add(sums, _last(p)))
        before = F.concat(F.array(F.lit(0)), tops)
        return F.transform(F.arrays_zip(parts.alias("part"), before.alias("top")), lambda p: F.transform(p["part"], lambda x: combine(p["top"], x)))

    return F.flatten(F.filter(bound(bound(values, in_parts), joined), lambda p: p.isNotNull()))


def _last(values: Column) -> Column:
    return F.coalesce(F.get(values, F.size(values) - 1), F.lit(0))


def with_base(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the array `_base`, spans of the three kinds by start."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("_base", F.array_sort(F.concat(*(_found(value, kind, *rule) for kind, rule in PATTERNS.items()))))


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the arrays `_base`, spans of the three kinds by start, and `_tokens`,
    other token-like strings that touch none of them."""
    value = F.coalesce(F.col(text), F.lit(""))
    found = with_base(docs, text).withColumn("_tokens", _found(value, "owned", TOKEN, 0, 20))
    apart = F.filter("_tokens", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.withColumn("_tokens", F.when(F.size("_tokens") > 0, apart).otherwise(F.col("_tokens")))


def _looks_random(value: Column) -> Column:
    return value.rlike(_DIGITS) & value.rlike(_LOWER) & value.rlike(_UPPER)


def ownership(found: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Of every candidate hash: how many distinct repositories and owners hold it. A
    missing repository or owner counts as one of its own."""
    held = found.select(
        F.explode(F.concat("_base", "_tokens")["hash"]).alias("hash"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
    )
    by_owner = held.distinct().groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def judged(found: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """`found` with `_spans`, all spans by start, each with how many `repositories` and
    `owners` hold its value: the base spans, and the tokens that one owner holds.

    Texts with the same candidates at the same places share one judgement, so rows may
    repeat and ids may be null. Texts without candidates get an empty array."""
    spans = F.concat("_base", "_tokens")
    listed = F.sha2(F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["start"], s["end"], s["kind"], s["hash"]))), 256)
    keyed = found.withColumn("_list", F.when(F.size(spans) > 0, listed))
    some = keyed.where("_list IS NOT NULL")
    stats = ownership(found, repository, owner)
    rows = some.select("_list", spans.alias("_all")).dropDuplicates(["_list"]).select("_list", F.explode("_all").alias("s"))
    kept = (F.col("s.kind") != "owned") | (F.col("owners") == 1)
    span = F.struct("s.start", "s.rank", "s.kind", "s.end", "s.hash", "repositories", "owners")
    lists = rows.join(stats, rows["s.hash"] == stats["hash"]).groupBy("_list").agg(F.array_sort(F.collect_list(F.when(kept, span))).alias("_spans"))
    none = keyed.where("_list IS NULL").withColumn("_spans", F.array().cast(lists.schema["_spans"].dataType))
    return some.join(lists, "_list").drop("_list").unionByName(none.drop("_list"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each row of `docs`, without its text: the key, the number of spans of
    each kind, the SHA-256 of the base spans' list, all spans as `kind:start:end`, in how
    many repositories the value of each span is (`repositories`, in the same order), and
    how many values are held by one owner (`n_live`) or copied by several (`n_copied`).

    A null or empty text has no spans. Equal rows get equal results."""
    slim = docs.select(F.col(key).alias("_key"), F.col(repository).alias("_repository"), F.col(owner).alias("_owner"), F.col(text).alias("_text"))
    found = materialize(candidates(slim, "_text").drop("_text"))
    rows = judged(found, F.col("_repository"), F.col("_owner"))
    count = lambda test: F.size(F.filter("_spans", test)).cast("long")
    return rows.select(
        F.col("_key").alias(key),
        *(_number(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_joined(F.col("_base")), 256).alias("base_sha256"),
        _joined(F.col("_spans")).alias("spans"),
        F.array_join(F.col("_spans")["repositories"].cast("array<string>"), ",").alias("repositories"),
        count(lambda s: s["owners"] == 1).alias("n_live"),
        count(lambda s: s["owners"] > 1).alias("n_copied"),
    )


def mask_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", mask: str = MASK) -> DataFrame:
    """`docs` with every span that `secret_report` lists replaced by `mask`. Rows,
    columns and null texts stay as they are; overlapping spans get one mask. Only rows
    that hold token-like candidates are joined with the corpus counts."""
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"), F.col(text).alias("_text"), F.col(repository).alias("_r"), F.col(owner).alias("_o"))
    like = F.coalesce(F.col("_text").rlike(TOKEN), F.lit(False))
    plain = with_base(rows.where(~like), "_text").withColumn("_cut", F.col("_base"))
    # A token may be an assigned value elsewhere, and its owner there counts too.
    assigned = F.coalesce(F.col("_text").rlike(PATTERNS["assign"][0]), F.lit(False))
    held = materialize(candidates(rows.where(like | assigned).select("_text", "_r", "_o"), "_text").drop("_text"))
    held = held.withColumn("_base", F.filter("_base", lambda s: s["kind"] == "assign"))
    owned = ownership(held, F.col("_r"), F.col("_o")).where("owners = 1")
    by_text = candidates(rows.where(like), "_text").withColumn("_same", F.sha2("_text", 256))
    live = by_text.select("_same", F.explode("_tokens").alias("s")).distinct().join(owned, F.col("s.hash") == F.col("hash"), "left_semi")
    live = live.groupBy("_same").agg(F.collect_list("s").alias("_live"))
    judged_rows = by_text.join(live, "_same", "left").withColumn("_cut", F.array_sort(F.concat("_base", F.coalesce("_live", F.slice("_base", 1, 0))))).drop("_live", "_same", "_tokens")
    masked = F.when(F.size("_cut") > 0, _without(F.col("_text"), F.col("_cut"), mask)).otherwise(F.col("_text"))
    return plain.unionByName(judged_rows).select(*(masked.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))


def _without(text: Column, spans: Column, mask: str) -> Column:
    """`text` with a mask for each of its spans, which are in order; one that begins inside
    another gets none. A very long text is cut up, as finding a place in it takes long."""

    def gaps(ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), ends)
        end = lambda gap: F.coalesce(gap["span"]["start"], F.lit(2**31 - 1))  # none follows the last gap
        found = F.transform(F.arrays_zip(before.alias("start"), spans.alias("span")), lambda gap: F.struct(gap["start"].alias("start"), end(gap).alias("end")))
        return F.filter(found, lambda gap: gap["start"] <= gap["end"])

    def masked(kept: Column) -> Column:
        return F.array_join(F.transform(parts, lambda part, number: cut(kept, part, number)), "")

    def cut(kept: Column, part: Column, number: Column) -> Column:
        first = number * PART
        here = F.filter(kept, lambda k: (k["end"] >= first) & (k["start"] < first + PART))

        def piece(k: Column) -> Column:
            start = F.greatest(k["start"], first)
            said = F.substr(part, start - first + 1, F.greatest(F.least(k["end"], first + PART) - start, F.lit(0)))
            return F.when((k["end"] >= first) & (k["end"] < first + PART), F.concat(said, F.lit(mask))).otherwise(said)

        return F.array_join(F.transform(here, piece), "")

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return bound(bound(running(F.transform(spans, lambda s: s["end"]), F.greatest), gaps), masked)
