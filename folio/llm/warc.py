"""Web archives (WARC 1.1) written and read by Spark, long records in segments.

Spark's text files hold any bytes and can be split anywhere, given a mark that
separates rows. Here that mark is the line that opens a record. Payloads are
framed in chunks that are cut wherever this line would appear inside them, so
archives of any size are read in parallel, a record at a time.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from folio.llm.frames import ship_package

ship_package()

_VERSION = "WARC/1.1"
_END = "\r\n\r\n"
#: Equal payloads are dealt out over so many tasks.
_SALTS = 64


def to_chunks(payload: bytes, size: int = 4096) -> bytes:
    """Chunked transfer framing of a payload, with a cut inside each ``WARC/1.1``."""
    inside = [m.start() + 2 for m in re.finditer(re.escape(_VERSION.encode()), payload)]
    cuts = sorted({*range(0, len(payload), size), *inside, len(payload)})
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes | None:
    """The payload within chunked transfer framing; None where the framing is broken."""
    parts, at = [], 0
    while True:
        begin = framed.find(b"\r\n", at) + 2
        head = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(;.*)?", framed[at : begin - 2], re.DOTALL) if begin > 1 else None
        if not head:
            return None
        if not (size := int(head[1], 16)):
            return b"".join(parts)
        at = begin + size + 2
        if framed[at - 2 : at] != b"\r\n":
            return None
        parts.append(framed[begin : at - 2])


def _each(function):
    return F.arrow_udf(lambda column: pa.array([None if x is None else function(x) for x in column.to_pylist()], pa.binary()), "binary")


def _record_id(row_id: Column, digest: Column, copy: Column) -> Column:
    return F.concat(F.lit("<urn:row:"), F.coalesce(row_id.cast("string"), F.lit("")), F.lit(":sha256:"), digest, F.lit(":"), copy.cast("string"), F.lit(">"))


def row_id(record_id: str) -> Column:
    """The id of the row that :func:`write_archives` named a record by."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:row:(.*):sha256:", 1), F.lit(""))


def _lines(**fields: Column) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields.items()])


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 100, segment_bytes: int = 8192, compression: str = "gzip"
) -> None:
    """Write a record for each row to archives in a new folder.

    Of rows whose payloads are equal and have at least ``least_revisit`` bytes,
    the one with the smallest id is a response and the others revisit it,
    without payload. Blocks above ``segment_bytes`` go on in continuation
    records. A null payload is empty, a null URL is left out, and line
    breaks in URLs are percent-encoded. Rows that repeat an id get records
    of their own. Rows without an id revisit others but are never revisited.
    Each task's file is compressed as a whole.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    safe_url = F.col(url_col)
    for unsafe, encoded in (("\r", "%0D"), ("\n", "%0A"), (_VERSION, "WARC/1%2E1")):
        safe_url = F.replace(safe_url, F.lit(unsafe), F.lit(encoded))
    rows = pages.select(F.col(id_col).alias("id"), safe_url.alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    equal = rows.where(F.col("size") >= least_revisit).groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = equal.select("same", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt_of"))
    salt = F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int")
    rows = rows.withColumn("salt", salt).join(equal.hint("shuffle_hash"), (F.col("digest") == F.col("same")) & (F.col("salt") == F.col("salt_of")), "left")
    rows = rows.withColumn("copy", F.row_number().over(W.partitionBy("digest", "salt", "id").orderBy("url")))
    revisit = F.col("first").isNotNull() & ~(F.col("id").eqNullSafe(F.col("first")) & (F.col("copy") == 1))

    page = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    whole = F.concat(page.cast("binary"), F.lit(f"Transfer-Encoding: chunked{_END}").cast("binary"), _each(to_chunks)(F.when(~revisit, F.col("payload"))))
    block = F.coalesce(whole, F.concat(page, _lines(Content_Length=F.col("size")), F.lit("\r\n")).cast("binary"))
    rows = rows.select("id", "url", "digest", "copy", "first", revisit.alias("revisit"), block.alias("block"))
    count = F.greatest(F.ceil(F.octet_length("block") / segment_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.substring(F.col("block"), k * segment_bytes + 1, F.lit(segment_bytes)))
    parts = rows.select("id", "url", "digest", "copy", "first", "revisit", F.octet_length("block").alias("total"), count.alias("parts"), F.posexplode(cut).alias("part", "piece"))

    own, goes_on = _record_id(F.col("id"), F.col("digest"), F.col("copy")), F.col("part") > 0
    head = _lines(
        WARC_Type=F.when(goes_on, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        WARC_Record_ID=F.when(goes_on, F.concat(F.rtrim(own, F.lit(">")), F.lit(":"), F.col("part") + 1, F.lit(">"))).otherwise(own),
        WARC_Date=F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.when(~goes_on, F.concat(F.lit("sha256:"), "digest")),
        WARC_Profile=F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Refers_To=F.when(F.col("revisit"), _record_id(F.col("first"), F.col("digest"), F.lit(1))),
        WARC_Segment_Number=F.when(F.col("parts") > 1, F.col("part") + 1),
        WARC_Segment_Origin_ID=F.when(goes_on, own),
        WARC_Segment_Total_Length=F.when(goes_on & (F.col("part") == F.col("parts") - 1), F.col("total")),
        Content_Type=F.when(~goes_on, "application/http;msgtype=response"),
        Content_Length=F.octet_length("piece"),
    )
    record = F.concat(F.concat(F.lit(f"{_VERSION}\r\n"), head, F.lit("\r\n")).cast("binary"), F.col("piece"))
    parts.select(record.cast("string").alias("value")).write.option("lineSep", _END).text(folder, compression=compression)


def _field(head: str, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _after(text: str, head: str) -> Column:
    """What follows a header and the empty line that ends it."""
    return F.substring(F.col(text).cast("binary"), F.octet_length(head) + len(_END) + 1, F.octet_length(text))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of plain or compressed archives, put together from their segments.

    Continuations are grouped by the record they go on from and joined in the
    order of their numbers. Returns ``record_id, record_type, refers_to, url,
    payload, payload_bytes, payload_digest`` (as recorded, without the name of
    its algorithm) and ``intact``: whether every block has its stated length,
    no segment is missing, segments add up to the stated total, the framing is
    sound and a SHA-256 digest fits. A revisit has no payload; its size is that
    of the page when it was fetched.
    """
    rows = spark.read.option("lineSep", f"{_VERSION}\r\n").text(folder).where("value <> ''")
    rows = rows.withColumn("head", F.substring_index("value", _END, 1)).withColumn("rest", _after("value", "head"))
    length = F.coalesce(_field("head", "Content-Length").try_cast("int"), F.lit(-1))
    sound = (F.octet_length("rest") == length + len(_END)) & (F.substring("rest", -len(_END), len(_END)) == F.lit(_END).cast("binary"))
    names = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest"}
    fields = {column: _field("head", name) for column, name in names.items()}
    number, total, origin = (_field("head", f"WARC-Segment-{x}") for x in ("Number", "Total-Length", "Origin-ID"))
    records = rows.select(*[value.alias(c) for c, value in fields.items()], number.cast("int").alias("number"), total.cast("long").alias("total"), origin.alias("origin"), F.substring(F.col("rest"), F.lit(1), length).alias("block"), sound.alias("intact"))

    first = F.min_by(F.struct(*fields), "number").alias("first")
    segments = F.array_sort(F.collect_list(F.struct("number", F.col("block").cast("string").alias("block")))).alias("segments")
    joined = (
        records.where("number is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("whole"))
        .agg(first, segments, F.max("total").alias("total"), F.min("intact").alias("intact"))
        .withColumn("block", F.array_join(F.transform("segments", lambda s: s["block"]), ""))
    )
    in_order = F.transform("segments", lambda s: s["number"]) == F.sequence(F.lit(1), F.size("segments"))
    complete = F.col("intact") & in_order & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False))
    records = records.where("number is null").select(*fields, "block", "intact").union(joined.select("first.*", F.col("block").cast("binary"), complete))

    records = records.withColumn("http", F.substring_index(F.col("block").cast("string"), _END, 1)).withColumn("body", _after("block", "http"))
    chunked = F.coalesce(F.lower(_field("http", "Transfer-Encoding")) == "chunked", F.lit(False))
    held = F.col("record_type") == "response"
    records = records.withColumn("payload", F.when(held & ~chunked, F.col("body")).otherwise(_each(from_chunks)(F.when(held & chunked, F.col("body")))))
    fits = ~F.lower("digest").startswith("sha256:") | (F.sha2("payload", 256) == F.lower(F.substring_index("digest", ":", -1)))
    return records.select(
        "record_id",
        "record_type",
        "refers_to",
        "url",
        "payload",
        F.when(held, F.octet_length("payload")).otherwise(_field("http", "Content-Length").try_cast("long")).cast("long").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        (F.col("intact") & (~held | (F.col("payload").isNotNull() & F.coalesce(fits, F.lit(True))))).alias("intact"),
    )
