"""Web archives: WARC records written and read back by many tasks, in any file system Spark reaches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfunnel.llm.common import written

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"  # between a header and its block, and after every record
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    code = F.sha1(payload)
    letters = F.concat(*[F.lpad(F.conv(F.substring(code, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(letters, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per page; pages with equal payloads keep one copy.

    Of the pages whose payloads are equal, the one with the smallest id becomes a response
    and the others revisit records that refer to it.  A null payload is empty; a null url is
    left out of the header, and line breaks in one are percent-encoded.  Pages without an id
    are responses unless a page with an id holds the same payload.  Rows that repeat an id are
    records of their own.  Other columns are not read.  Records are lines of Spark's text writer that end as WARC records do.
    """
    data = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    data = data.withColumn("digest", payload_digest(F.encode("html", "utf-8")))
    first = written(data.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first_id"), "warc-repeated")
    data = data.join(first, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda c: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")), F.lit(">\r\n"))
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), urn("first_id")))
        .otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END))
    data.select(F.concat(header, block).alias("value")).write.option("lineSep", END).text(path)


def _fields(data: bytes) -> tuple[dict[bytes, bytes], int]:
    """Header fields of what follows a magic line, and where the block starts; no fields if it is no header."""
    end = data.find(END.encode())
    if end < 0:
        return {}, 0
    lines = [line.partition(b":") for line in data[:end].split(b"\r\n")]
    if not all(colon for _, colon, _ in lines):
        return {}, 0
    return {k.strip().lower(): v.strip() for k, _, v in lines}, end + len(END)


def _next_start(start: int, data: bytes) -> int | None:
    """Where the record after this one starts if this one is real; None if it can't be."""
    fields, block = _fields(data)
    length = fields.get(b"content-length", b"")
    return start + block + int(length) + len(END) + len(MAGIC) if length.isdigit() and len(length) < 16 else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[int], list[bytes]]]:
    """The values of a scan by split: file, split, where each value starts in the split, and the values.

    Only a task that scans the archives itself sees the values in the order of the file.
    """
    rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
    for (file, split), part in groupby(rows, key=lambda r: r[:2]):
        at = 0
        for *_, data in part:
            yield file, split, at, data
            at += len(data) + len(MAGIC)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _links(rows: DataFrame) -> DataFrame:
    """For every candidate: its size, where the next record starts, and where the chain from it leaves the split.

    ``last`` and ``until`` are the start and end of the last record of that chain within the split.
    """
    names = ("file", "split", "start", "size", "next", "leaves", "last", "until")
    arrow = pa.schema([(n, pa.int64()) for n in names])

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (file, split), part in groupby(_candidates(batches), key=lambda r: r[:2]):
            found = [(at, len(data) + len(MAGIC), _next_start(at, data)) for _, _, at, data in part]
            end, leaves = sum(found[-1][:2]), {}
            for s, _, n in reversed(found):
                leaves[s] = (None,) * 3 if n is None else (n, s, n) if n >= end else leaves.get(n, (None, s, n))
            for s, size, n in found:
                yield file, split, s, size, n, *leaves[s]

    return rows.mapInArrow(lambda batches: _batches(chains(batches), arrow), ", ".join(f"`{n}` long" for n in names))


def _entries(links: DataFrame) -> DataFrame:
    """For every split: where its first real record starts, and the record that reaches into it from before."""
    order = Window.partitionBy("file").orderBy("split")
    splits = written(links.groupBy("file", "split").agg(F.sum("size").alias("length")).withColumn(
        "base", F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))),
        "warc-splits")
    moved = lambda c: (F.col(c) + F.col("base")).alias(c)
    chain = links.join(splits.drop("length"), ["file", "split"]).select(
        "file", "split", (F.col("start") + F.col("base")).alias("at"), (F.col("leaves") + F.col("base")).alias("to"),
        moved("last"), moved("until"))
    chain = written(chain, "warc-chain")
    # pointer jumping: what is reached doubles with every round, and so does the length of a jump
    jump = chain.select("file", "at", "to").where("to is not null")
    reached = chain.where(F.col("at") == len(MAGIC)).select("file", "at")
    count = reached.count()
    while True:
        far = jump.select("file", F.col("at").alias("to"), F.col("to").alias("far"))
        reached = written(reached.union(reached.join(jump, ["file", "at"]).select("file", "to")).distinct(),
                          "warc-reached")
        now = reached.count()
        if now == count:
            break
        count = now
        jump = written(jump.join(far, ["file", "to"]).select("file", "at", F.col("far").alias("to")), "warc-jumps")
    real = chain.join(reached, ["file", "at"]).groupBy("file", "split").agg(
        F.min("at").alias("entry"), F.max(F.struct("last", "until")).alias("end"))
    before = F.last("end", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return splits.join(real, ["file", "split"], "left").select(
        "file", "split", "base", "entry", before.alias("before")).select(
        "file", "split", "base", "entry", "before.last", "before.until")


def _pieces(links: DataFrame) -> DataFrame:
    """The candidates that are no whole record: ``file, split, start`` and the ``record`` they are a piece of.

    A piece of nothing, such as what follows a damaged record, has no record.
    """
    arrow = pa.schema([(n, pa.int64()) for n in ("file", "split", "start", "record")])

    def run(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        base, expected, record, until = (first[k] for k in ("base", "entry", "last", "until"))
        out = []
        for start, size, following in sorted(zip(*[table[c].to_pylist() for c in ("start", "size", "next")])):
            at, whole = base + start, False
            if at == expected:
                record = at if following is not None else None
                until = expected = None if following is None else base + following
                whole = following is not None and start + size >= following
            if not whole:
                out.append((first["file"], first["split"], start, record if until is not None and at < until else None))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4, schema=arrow)

    entries = written(_entries(links), "warc-entries")
    return (links.drop("leaves", "last", "until").join(entries, ["file", "split"]).groupBy("file", "split")
            .applyInArrow(run, "file long, split long, start long, record long"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of uncompressed archives.

    Returns ``record_type, record_id, target_uri, payload_digest, refers_to`` from the
    headers (null where absent), ``payload_bytes`` and ``payload`` (null for revisits).

    Tasks read splits of the files, cut at every magic line, and emit for each candidate
    where the next record would start.  Only candidates on the chain from the start of
    their file are records; a magic line inside a payload is not, and the pieces it cut are
    joined again.  A chain that breaks, in a damaged file, ends there.
    """
    rows = (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("data")))
    pieces = written(_pieces(written(_links(rows), "warc-links")), "warc-pieces").withColumn("piece", F.lit(True))
    placed = pa.schema([("file", pa.int64()), ("split", pa.int64()), ("start", pa.int64()), ("data", pa.binary())])
    # places are told before the join, after which rows may come in any order
    data = rows.mapInArrow(lambda batches: _batches(_candidates(batches), placed),
                           "file long, split long, start long, data binary").join(
        pieces, ["file", "split", "start"], "left")
    joined = (data.where("record is not null").groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("split", "start", "data"))).alias("parts"))
              .select(F.array_join(F.transform("parts", lambda p: p.data.cast("string")), MAGIC).cast("binary")
                      .alias("data")))
    arrow = pa.schema([*[(n, pa.string()) for n in ("record_type", "record_id", "target_uri", "payload_digest",
                                                    "refers_to")], ("payload_bytes", pa.int64()),
                       ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for data in b.column(0).to_pylist():
                fields, start = _fields(data)
                if not fields.get(b"content-length", b"").isdigit():
                    continue  # the broken end of a chain
                block = data[start:start + int(fields[b"content-length"])]
                status, _, rest = block.partition(b"\r\n")
                http, body = _fields(rest) if status.startswith(b"HTTP/") else ({}, 0)
                payload = rest[body:] if http else block
                kind = fields.get(b"warc-type", b"").decode()
                text = lambda k: fields[k].decode("utf-8", "replace") if k in fields else None
                size = int(http.get(b"content-length", len(payload))) if kind == "revisit" else len(payload)
                out.append((kind, text(b"warc-record-id"), text(b"warc-target-uri"), text(b"warc-payload-digest"),
                            text(b"warc-refers-to"), size, None if kind == "revisit" else payload))
            cols = list(zip(*out)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, arrow)], schema=arrow)

    return data.where("piece is null").select("data").union(joined).mapInArrow(
        parse, "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
               "payload_bytes long, payload binary")
