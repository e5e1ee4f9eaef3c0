"""Read and write WARC records, and archive web pages with payload deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.tasks import column, prepare_workers, temp_column_name, text_column
from spokeline.llm.warc_source import FIELD_COLUMNS, WarcDataSource, record_schema
from spokeline.scratch import broadcast_if_small, materialize_to_parquet
from spokeline.sources.folders import Folder

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    header_columns: Sequence[str] = (),
    content: bool = True,
    **options: int | str,
) -> DataFrame:
    """Read the records matching `where` from a file, or from the `.warc` and `.warc.gz` files under a directory.

    Predicates on header columns are pushed down and evaluated before a record's content block is read.
    With `content=False`, all blocks are skipped. A missing path or a corrupt file raises an error; an
    empty directory yields no records.
    """
    _register(spark)
    defaults = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "headerColumns": ",".join(header_columns),
    }
    reader = (
        spark.read.format("warc")
        .schema(record_schema(header_columns, content))
        .options(**defaults | options)
    )
    records = reader.load(Folder(spark, path).require().uri)
    # Spark keeps one Python reader per load, so a filter pushed down by one query would also apply to
    # other queries on this DataFrame. observe() acts as a pushdown barrier, leaving later filters to Spark.
    return (records if where is None else records.filter(where)).observe(
        temp_column_name(), F.count("*").alias("records")
    )


def write_warc(records: DataFrame, path: str, **options: int | str) -> None:
    """Append records to the archive directory `path`. Accepts any of the columns returned by `read_warc`."""
    _register(records.sparkSession)
    output_cols = [
        name
        for name in records.columns
        if name in (*FIELD_COLUMNS, "headers", "http_headers", "payload")
    ]
    writer = (
        records.select(*output_cols)
        .write.format("warc")
        .mode("append")
        .options(**options)
    )
    writer.save(Folder(records.sparkSession, path).create().uri)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    **options: int | str,
) -> None:
    """Write one record per page, with its UTF-8 encoded HTML as the payload and its integer id in a header.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    a `response` and the others are `revisit` records that refer to it. Null HTML becomes an empty payload,
    a null URL becomes `about:blank`, and pages are never truncated. Each duplicate row gets its own
    record; a page with a null id is always a response. Other columns are ignored.
    """
    hashed_pages = pages.select(
        column(id_col).cast("long").alias("id"),
        F.coalesce(text_column(url_col), F.lit("about:blank")).alias("target_uri"),
        F.coalesce(column(html_col).cast("string"), F.lit(""))
        .cast("binary")
        .alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    originals = (
        hashed_pages.filter(
            (F.octet_length("body") >= min_revisit_bytes) & F.col("id").isNotNull()
        )
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter("original < last")
    )
    is_revisit = F.coalesce(F.col("id") > F.col("original"), F.lit(False))
    records = hashed_pages.join(
        broadcast_if_small(originals.drop("last")), "digest", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("id").alias("record_id"),
        "target_uri",
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.create_map(F.lit(PAGE_ID_FIELD), F.col("id").cast("string")).alias("headers"),
        F.concat(F.lit(_HTTP_HEAD), F.octet_length("body")).alias("http_headers"),
        F.when(~is_revisit, F.col("body")).alias("payload"),
    )
    write_warc(records, path, **options)


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read archived pages as `page_id`, `url`, `record_type`, `refers_to` (original page id) and the full `payload`.

    Named expressions over `payload` replace that column. They are evaluated before revisits are joined to
    their responses, so `read_pages(spark, path, size=F.length("payload"))` avoids shuffling payloads. A
    revisit whose response is not in the archive has nulls for `refers_to` and the payload columns.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    page_cols = [
        F.col("page_id").try_cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]
    content = F.struct(
        *[expr.alias(name) for name, expr in payload_exprs.items()]
    ).alias("content")
    responses = read_warc(spark, path, "record_type = 'response'", [PAGE_ID_FIELD])
    responses = materialize_to_parquet(
        responses.select(*page_cols, "record_id", content), "responses"
    )
    revisits = read_warc(
        spark, path, "record_type = 'revisit'", [PAGE_ID_FIELD], content=False
    )
    revisits = materialize_to_parquet(
        revisits.select(*page_cols, F.col("refers_to").alias("record_id")), "revisits"
    )
    referenced_responses = responses.join(
        broadcast_if_small(revisits.select("record_id").distinct()),
        "record_id",
        "left_semi",
    )
    originals = referenced_responses.selectExpr(
        "record_id", "page_id AS refers_to", "content"
    ).dropDuplicates(["record_id"])
    all_pages = responses.unionByName(
        revisits.join(broadcast_if_small(originals), "record_id", "left"),
        allowMissingColumns=True,
    )
    return all_pages.select("page_id", "url", "record_type", "refers_to", "content.*")


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its response's id."""
    hex_digest = F.md5(F.concat_ws(":", id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
