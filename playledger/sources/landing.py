"""Parsing landed API responses held as raw JSON text.

Page and metadata bodies are parsed once into VARIANT, whose fields are read
by path. The service changes field shapes (an artist is an object or a bare
string, a one-item list arrives as a lone object), so every field is read
through a type test instead of a fixed struct schema, which would turn an
unexpected shape into NULL silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.text import blank_to_null, trim_unicode


def read_landed_pages(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed pages as (batch, page, fetched_at, body) rows.

    ``fmt='parquet'`` reads the landing table as written by the fetcher.
    ``fmt='jsonl'`` reads text files holding one JSON envelope per line,
    ``{"batch": .., "page": .., "fetched_at": "..", "response": {..}}``; the
    response is kept as JSON text, exactly as a body column would hold it.
    A line that is not JSON keeps its text as the body, so the audit still
    reports it as malformed.
    """
    from playledger.schemas import PLAY_PAGES

    if fmt == "parquet":
        return spark.read.schema(PLAY_PAGES).parquet(path)
    if fmt != "jsonl":
        raise ValueError(f"unknown landing format: {fmt!r}")
    lines = spark.read.text(path).withColumn("_e", F.expr("try_parse_json(value)"))
    return lines.select(
        vget("_e", "$.batch", "bigint").alias("batch"),
        vget("_e", "$.page", "int").alias("page"),
        F.to_timestamp(vget("_e", "$.fetched_at", "string")).alias("fetched_at"),
        F.when(F.col("_e").isNull(), F.col("value"))
        .otherwise(F.to_json(vget("_e", "$.response"))).alias("body"),
    )


def parse(col: str) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON."""
    return F.expr(f"try_parse_json({col})")


def vget(v: str, path: str, type_: str = "variant") -> Column:
    return F.expr(f"try_variant_get({v}, '{path}', '{type_}')")


def vstr(v: str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(F.expr(f"schema_of_variant(try_variant_get({v}, '{path}', 'variant'))") == "STRING",
                  vget(v, path, "string"))


def vtext(v: str, path: str) -> Column:
    """The value at ``path`` rendered as text (strings as-is, numbers as digits)."""
    return vget(v, path, "string")


def is_object(v: str, path: str) -> Column:
    return vget(v, path, "map<string,variant>").isNotNull()


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def page_status(pages: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed body), ``_items`` (the play list) and ``status``.

    status is 'malformed' (not JSON), 'error' (a top-level error key),
    'no_plays' (no or an empty play list) or 'ok'. A lone play object is a
    list of one.
    """
    parsed = pages.withColumn("_v", parse("body"))
    items = F.coalesce(
        vget("_v", "$.recenttracks.track", "array<variant>"),
        F.when(is_object("_v", "$.recenttracks.track"), F.array(vget("_v", "$.recenttracks.track"))),
    )
    status = (
        F.when(F.col("_v").isNull(), F.lit("malformed"))
        .when(vget("_v", "$.error").isNotNull(), F.lit("error"))
        .when(F.col("_items").isNull() | (F.size("_items") == 0), F.lit("no_plays"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("_items", items).withColumn("status", status)


def _total_pages() -> Column:
    """The page total that a parsed body states, where it is all digits."""
    total = vtext("_v", '$.recenttracks["@attr"].totalPages')
    return F.when(total.rlike(r"^[0-9]+\z"), total.try_cast("bigint"))


def landing_audit(pages: DataFrame) -> DataFrame:
    """One row per landed page row with its status, item count and page total."""
    return page_status(pages).select(
        "batch", "page", "fetched_at", "status",
        F.when(F.col("status") == "ok", F.size("_items")).otherwise(F.lit(0)).cast("long").alias("items"),
        _total_pages().alias("total_pages"),
    )


def missing_pages(requests: DataFrame) -> DataFrame:
    """The unbroken blocks of pages that each fetch run never got, and the time range to fetch again.

    A page has arrived when one of its answers is JSON with a ``recenttracks`` object. A run
    should have pages 1 to the largest page total that it was told, and page 1 in any case. Pages go from the
    newest play to the oldest, so a block lies between the oldest play before it (``to_ts``) and
    the newest after it (``from_ts``); where no play bounds it, the bounds that the run asked for do.

    Bodies are reduced to a few numbers a page before anything is shuffled by run, and blocks are
    found between neighbouring pages, so a huge page total costs nothing.
    """
    times = F.transform(
        F.filter(cleaned_items(F.col("_items")),
                 lambda i: ~i["now_playing"] & i["reason"].isNull() & (i["timestamp"] > 0)),
        lambda i: i["timestamp"])
    answers = page_status(spread(requests)).select(
        "run", F.col("page").cast("long").alias("page"), "from_ts", "to_ts",
        F.coalesce(is_object("_v", "$.recenttracks"), F.lit(False)).alias("arrived"),
        _total_pages().alias("total"), times.alias("times"))
    pages = answers.groupBy("run", "page").agg(
        F.max("arrived").alias("arrived"),
        F.max(F.when(F.col("arrived"), F.col("total"))).alias("total"),
        F.min(F.when(F.col("arrived"), F.array_min("times"))).alias("oldest"),
        F.max(F.when(F.col("arrived"), F.array_max("times"))).alias("newest"),
        F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts"))
    runs = pages.groupBy("run").agg(
        F.greatest(F.max("total"), F.lit(1).cast("long")).alias("last"),
        F.min("from_ts").alias("asked_from"), F.max("to_ts").alias("asked_to"))
    # The page after the last one closes a block at the end of the run.
    none = F.lit(None).cast("long")
    ends = runs.select("run", (F.col("last") + 1).alias("page"), none.alias("oldest"), none.alias("newest"))
    marks = (
        pages.where("arrived").select("run", "page", "oldest", "newest").unionByName(ends)
        .groupBy("run", "page").agg(F.min("oldest").alias("oldest"), F.max("newest").alias("newest"))
    )
    in_run = Window.partitionBy("run").orderBy("page")
    blocks = marks.select(
        "run",
        (F.coalesce(F.lag("page").over(in_run), F.lit(0)) + 1).alias("first_page"),
        (F.col("page") - 1).alias("last_page"),
        F.max("newest").over(in_run.rowsBetween(0, Window.unboundedFollowing)).alias("newest_after"),
        F.min("oldest").over(in_run.rowsBetween(Window.unboundedPreceding, -1)).alias("oldest_before"))
    return (
        blocks.where(F.col("first_page") <= F.col("last_page")).join(runs, "run")
        .where(F.col("first_page") <= F.col("last"))
        .select("run", "first_page", "last_page",
                F.coalesce("newest_after", "asked_from").alias("from_ts"),
                F.coalesce("oldest_before", "asked_to").alias("to_ts"))
    )


def _typed(item: Column, path: str) -> Column:
    """(t, v): the JSON type name of the value at ``path`` and its text."""
    got = F.try_variant_get(item, path, "variant")
    return F.struct(F.schema_of_variant(got).alias("t"), F.try_variant_get(item, path, "string").alias("v"))


def _raw_fields(item: Column, pos: Column) -> Column:
    """Every path an item rule reads, each read once."""
    return F.struct(
        pos.alias("pos"),
        F.try_variant_get(item, '$["@attr"].nowplaying', "string").alias("np"),
        _typed(item, "$.artist").alias("a"),
        _typed(item, "$.artist.name").alias("an"),
        _typed(item, '$.artist["#text"]').alias("at"),
        _typed(item, "$.name").alias("n"),
        _typed(item, '$["#text"]').alias("t"),
        _typed(item, "$.album").alias("al"),
        _typed(item, '$.album["#text"]').alias("alt"),
        _typed(item, "$.album.title").alias("ali"),
        F.try_variant_get(item, "$.date.uts", "string").alias("uts"),
        _typed(item, "$.loved").alias("lv"),
    )


def _string(x: Column) -> Column:
    return F.when(x["t"] == "STRING", x["v"])


def _first_nonempty(x: Column, y: Column) -> Column:
    return F.when(_nonempty(_string(x)), _string(x)).otherwise(_string(y))


def _is_object(x: Column) -> Column:
    return F.coalesce(x["t"].startswith("OBJECT"), F.lit(False))


def _clean_fields(r: Column) -> Column:
    """Field rules: choose, then trim. See ``page_items``."""
    artist = F.when(_is_object(r["a"]), _first_nonempty(r["an"], r["at"])).otherwise(_string(r["a"]))
    album = F.when(_is_object(r["al"]), _first_nonempty(r["alt"], r["ali"])).otherwise(_string(r["al"]))
    uts = r["uts"]
    good = uts.rlike(r"^[0-9]+\z") & uts.try_cast("bigint").isNotNull()
    return F.struct(
        r["pos"].alias("pos"),
        F.coalesce(r["np"] == "true", F.lit(False)).alias("now_playing"),
        trim_unicode(artist).alias("artist"),
        trim_unicode(_first_nonempty(r["n"], r["t"])).alias("track"),
        blank_to_null(trim_unicode(album)).alias("album"),
        F.when(uts.isNull(), F.lit(0).cast("bigint")).when(good, uts.try_cast("bigint")).alias("timestamp"),
        F.coalesce(_string(r["lv"]) == "1", F.lit(False)).alias("is_loved"),
        (uts.isNotNull() & ~good).alias("bad_ts"),
    )


def _with_reason(c: Column) -> Column:
    reason = (
        F.when(c["artist"].isNull() | (c["artist"] == ""), F.lit("blank_artist"))
        .when(c["track"].isNull() | (c["track"] == ""), F.lit("blank_track"))
        .when(c["bad_ts"], F.lit("bad_timestamp"))
    )
    return F.struct(*[c[k].alias(k) for k in
                      ("pos", "now_playing", "artist", "track", "album", "timestamp", "is_loved")],
                    reason.alias("reason"))


def cleaned_items(items: Column) -> Column:
    """The page's item array mapped to cleaned item structs (with pos and reason).

    Chained ``transform``s read each JSON path once per item, then apply the
    rules to the extracted values; keeping this inside one array expression
    means no filter on a derived field is pushed below it and recomputed.
    """
    raw = F.transform(items, lambda item, i: _raw_fields(item, i))
    return F.transform(F.transform(raw, _clean_fields), _with_reason)


def _explode(parsed: DataFrame, keep) -> DataFrame:
    arr = cleaned_items(F.col("_items"))
    if keep is not None:
        arr = F.filter(arr, keep)
    return parsed.select("batch", "page", "fetched_at", F.explode(arr).alias("i")).select(
        "batch", "page", F.col("i.pos").alias("pos"), "fetched_at",
        *[F.col(f"i.{k}").alias(k) for k in ("now_playing", "artist", "track", "album", "timestamp",
                                             "is_loved", "reason")])


MALFORMED_PAGE = "malformed_page"


def landed_rows(pages: DataFrame) -> DataFrame:
    """Every item of every page, plus one marker row per malformed page.

    ``page_items`` columns plus ``body``, which only the markers carry
    (reason 'malformed_page', pos NULL). A load stages this one table and
    takes items, rejected items and quarantined pages from it, so every
    page is parsed once.
    """
    parsed = page_status(spread(pages))
    marker = F.array(F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit(False).alias("now_playing"),
        F.lit(None).cast("string").alias("artist"), F.lit(None).cast("string").alias("track"),
        F.lit(None).cast("string").alias("album"), F.lit(None).cast("bigint").alias("timestamp"),
        F.lit(False).alias("is_loved"), F.lit(MALFORMED_PAGE).alias("reason"),
    ))
    arr = F.when(F.col("status") == "malformed", marker).otherwise(cleaned_items(F.col("_items")))
    return parsed.select("batch", "page", "fetched_at", "body", F.explode(arr).alias("i")).select(
        "batch", "page", F.col("i.pos").alias("pos"), "fetched_at",
        *[F.col(f"i.{k}").alias(k) for k in ("now_playing", "artist", "track", "album", "timestamp",
                                             "is_loved", "reason")],
        F.when(F.col("i.reason") == MALFORMED_PAGE, F.col("body")).alias("body"),
    )


def page_items(pages: DataFrame) -> DataFrame:
    """Every item of every parsable page row, with cleaned fields and a reject reason.

    Columns: batch, page, pos, fetched_at, now_playing, artist, track, album,
    timestamp, is_loved, reason. ``reason`` is NULL for a usable play, else
    'blank_artist', 'blank_track' or 'bad_timestamp' (first that applies).
    Fields are chosen first and trimmed after, so a blank ``name`` is not
    replaced by ``#text``.
    """
    return explode_items(page_status(spread(pages)))


def explode_items(parsed: DataFrame) -> DataFrame:
    """``page_items`` for pages already run through ``page_status``."""
    return _explode(parsed, None)


ITEM_COLUMNS = ["batch", "page", "pos", "fetched_at", "artist", "track", "album", "timestamp", "is_loved"]


def usable(items: DataFrame) -> DataFrame:
    """Items of ``page_items`` that become plays, with the normalized columns."""
    return items.where(~F.col("now_playing") & F.col("reason").isNull()).select(*ITEM_COLUMNS)


def rejected(items: DataFrame) -> DataFrame:
    """Items of ``page_items`` that cannot become plays (now-playing aside)."""
    return items.where(~F.col("now_playing") & F.col("reason").isNotNull()).select(
        "batch", "page", "pos", "fetched_at", "reason")


def normalized_plays(pages: DataFrame) -> DataFrame:
    """Usable play items: batch, page, pos, fetched_at, artist, track, album, timestamp, is_loved."""
    keep = lambda i: ~i["now_playing"] & i["reason"].isNull()
    return _explode(page_status(spread(pages)), keep).select(*ITEM_COLUMNS)


def rejected_play_items(pages: DataFrame) -> DataFrame:
    """Items that cannot become plays (now-playing items aside), with the reason."""
    keep = lambda i: ~i["now_playing"] & i["reason"].isNotNull()
    return _explode(page_status(spread(pages)), keep).select("batch", "page", "pos", "fetched_at", "reason")


def spread(pages: DataFrame) -> DataFrame:
    """Spread page rows over all cores when the scan yields fewer partitions.

    Parsing a page is far costlier than moving its text, and a landed file
    with a few large row groups would otherwise be parsed by a few tasks.
    A round-robin shuffle of the raw rows (no key, so no skew) fixes that;
    inputs that already have enough partitions are left alone.
    """
    if pages.isStreaming:
        return pages
    try:
        cores = pages.sparkSession.sparkContext.defaultParallelism
        partitions = pages.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan's split.
        return pages
    return pages.repartition(cores) if partitions < cores else pages


def track_info_latest(info: DataFrame) -> DataFrame:
    """One answer per requested (artist, track): status, album, duration_ms, global_playcount.

    A response is usable when it is JSON with a ``track`` object and no
    top-level error. Values come from the usable response fetched last
    (ties: the larger body text); keys with none are 'failed' with NULLs.
    """
    return _latest_answers(info, ["album", "duration_ms", "global_playcount"])


def track_tags(info: DataFrame) -> DataFrame:
    """The tag names of each requested (artist, track), as the answer used by ``track_info_latest`` has them."""
    return _latest_answers(info, ["tags"]).drop("status")


def answers(info: DataFrame) -> DataFrame:
    """Every response: ``artist``, ``track``, ``fetched_at``, ``body``, whether it is ``usable``, and the values read from it."""
    album = F.when(
        is_object("_v", "$.track.album"),
        F.when(_nonempty(vstr("_v", "$.track.album.title")), vstr("_v", "$.track.album.title"))
        .when(_nonempty(vstr("_v", '$.track.album["#text"]')), vstr("_v", '$.track.album["#text"]')),
    )

    def digits(path: str) -> Column:
        s = vstr("_v", path)
        return F.coalesce(F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")), F.lit(0).cast("bigint"))

    # A lone tag comes as an object instead of a list.
    tags = F.expr("""transform(coalesce(try_variant_get(_v, '$.track.toptags.tag', 'array<variant>'),
                                        array(try_variant_get(_v, '$.track.toptags.tag', 'variant'))),
                               t -> try_variant_get(t, '$.name', 'string'))""")
    return info.withColumn("_v", parse("body")).select(
        "artist", "track", "fetched_at", "body",
        (F.col("_v").isNotNull() & vget("_v", "$.error").isNull() & is_object("_v", "$.track")).alias("usable"),
        album.alias("album"), digits("$.track.duration").alias("duration_ms"),
        digits("$.track.playcount").alias("global_playcount"), tags.alias("tags"))


def _latest_answers(info: DataFrame, values: list[str]) -> DataFrame:
    best = answers(info).groupBy("artist", "track").agg(
        F.max(F.when(F.col("usable"), F.struct("fetched_at", "body", *values))).alias("_best"))
    return best.select(
        "artist", "track",
        F.when(F.col("_best").isNotNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        *(F.col(f"_best.{c}").alias(c) for c in values),
    )
