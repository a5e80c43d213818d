"""Web captures: archive pages as WARC transactions and reassemble transactions from records.

A capture is a response or revisit record plus the request and metadata records written with it.
These records reference each other through ``WARC-Concurrent-To`` and can appear in any order and in
any file, so they are reassembled by joining on record ids.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    when,
)

from veilframe.llm.documents import flag_possible_matches
from veilframe.llm.warc import write_records
from veilframe.operators.joins import join_summary
from veilframe.workspace import materialize

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

PAGE_ID_FIELD = "page-id"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row as request, response and metadata records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores
    the payload, and the others become revisits of that record. Null ids sort lowest, and tied rows
    all store the payload. Null html is treated as empty, a null url becomes ``about:blank``, and
    whitespace and control characters in urls are escaped. Duplicate rows write the same capture
    again with the same record ids. Other columns are ignored.

    Returns the list of files in the newly created ``output_dir``. Empty input produces an empty
    directory.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    pages = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    duplicates = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("keeper"), count("*").alias("copies")
        )
        .filter("copies > 1")
    )
    captured_at_utc = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    records = _build_warc_records(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    # Shuffle only the pages that may have a duplicate payload.
    pages = flag_possible_matches(pages, duplicates, "digest")
    annotated = join_summary(
        pages.filter("possible"), duplicates, ["digest"], "copies"
    ).unionByName(pages.filter(~col("possible")), allowMissingColumns=True)
    return write_records(annotated.select(inline(records)), output_dir)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into one row per capture.

    Each row has the ``capture_id``, the ``response`` (or revisit or resource record), the
    ``requests`` and ``metadata`` arrays and, for a revisit, the ``original`` response and its
    metadata.

    Links are followed in both directions, and metadata can link to a response through its request.
    A record linked to several responses is assigned to the one with the smallest id. Orphan records
    become captures with a null response rather than being dropped. Duplicate responses produce
    duplicate rows; requests and metadata are deduplicated. Other record types are ignored. Empty
    input returns no rows.
    """
    records = materialize(records)
    is_response = col("record_type").isin("response", "revisit", "resource")
    responses = records.filter(is_response)
    related_records = records.filter(col("record_type").isin("request", "metadata"))

    def collect_records(record_type: str) -> Column:
        record = struct(*(name for name in records.columns if name != "archive"))
        return array_sort(collect_set(when(col("record_type") == record_type, record)))

    related_by_capture = materialize(
        related_records.join(
            _resolve_capture_ids(records, is_response), "record_id", "left"
        )
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    responses = responses.select(
        col("record_id").alias("capture_id"), struct("*").alias("response")
    )
    captures = responses.join(related_by_capture, "capture_id", "full").withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )

    revisits = records.filter("record_type = 'revisit' AND refers_to IS NOT NULL")
    revisit_counts = revisits.groupBy(col("refers_to").alias("capture_id")).count()
    originals = materialize(
        responses.join(materialize(revisit_counts), "capture_id")
        .groupBy("capture_id", "count")
        .agg(F.min("response").alias("response"))
        .join(related_by_capture, "capture_id", "left")
        .select(
            col("capture_id").alias("cited"),
            "count",
            struct("response", "metadata").alias("original"),
        )
    )
    # Most captures reference no original. Use their own id as the join key to avoid null-key skew.
    is_revisit = expr(
        "response.record_type = 'revisit' AND response.refers_to IS NOT NULL"
    )
    join_key = when(is_revisit, col("response.refers_to")).otherwise(col("capture_id"))
    resolved = join_summary(
        captures.withColumn("cited", join_key), originals, ["cited"], "count"
    )
    original = when(is_revisit, col("original"))
    return resolved.select(*captures.columns, original.alias("original"))


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a capture's metadata field, or null. ``name`` must be lowercase."""
    fields = flatten(array_compact(metadata["fields"]))
    return get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _resolve_capture_ids(records: DataFrame, is_response: Column) -> DataFrame:
    """Map each ``record_id`` that is one or two hops from a response to that response's id."""
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id"))
    response_ids = records.filter(is_response).select(col("record_id").alias("other"))
    direct_matches = materialize(
        links.join(response_ids, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    indirect_matches = (
        records.filter("record_type = 'metadata'")
        .select("record_id", explode("concurrent_to").alias("other"))
        .join(direct_matches, "record_id", "left_anti")
        .join(direct_matches.withColumnRenamed("record_id", "other"), "other")
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    return direct_matches.union(indirect_matches)


def _build_warc_records(warc_date: str) -> Column:
    """Build a page's request, response and metadata records as (``head``, ``block``) structs."""

    def build_record_id(role: str, prefix: str = "") -> Column:
        name = concat_ws(
            "\n", lit(role), "digest", f"{prefix}url", col(f"{prefix}page_id")
        )
        # The fixed version and variant digits make this a valid name-based UUID.
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def build_record(
        role: str,
        warc_type: Column,
        content_type: str,
        block: Column,
        extra_headers: dict,
    ) -> Column:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": build_record_id(role),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            **extra_headers,
            "Content-Type": lit(content_type),
        }
        lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
        head = concat_ws("\r\n", *lines)
        return struct(head.alias("head"), block.cast("binary").alias("block"))

    is_revisit = col("keeper").isNotNull() & ~col("keeper.page_id").eqNullSafe(
        col("page_id")
    )
    host, path = (
        regexp_extract("url", "^[^:]*://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = concat(
        lit("GET /"), path, lit(" HTTP/1.1\r\nHost: "), host, lit("\r\n\r\n")
    )
    head_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = concat(lit(head_prefix), length("payload"), lit("\r\n\r\n")).cast(
        "binary"
    )
    response = when(is_revisit, http_head).otherwise(concat(http_head, "payload"))
    payload_headers = {
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, build_record_id("response", prefix="keeper.")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("keeper.url")),
    }
    metadata = coalesce(
        concat(lit(f"{PAGE_ID_FIELD}: "), "page_id", lit("\r\n")), lit("")
    )
    link_header = {"WARC-Concurrent-To": build_record_id("response")}
    warc_type = when(is_revisit, "revisit").otherwise("response")
    return array(
        build_record(
            "request",
            lit("request"),
            "application/http;msgtype=request",
            request,
            link_header,
        ),
        build_record(
            "response",
            warc_type,
            "application/http;msgtype=response",
            response,
            payload_headers,
        ),
        build_record(
            "metadata",
            lit("metadata"),
            "application/warc-fields",
            metadata,
            link_header,
        ),
    )
