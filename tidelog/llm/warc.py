"""Web archives as tables or WARC files, and an audit that finds where a replica differs.

The audit hashes each capture, then ordered ranges of captures, into a tree per
archive.  Two trees are compared from their roots down, and only branches whose
hashes differ are followed, so the comparison of intact archives ends at once.

A stored copy of a capture is sound if its body has the SHA-256 digest that was
noted for it; a copy without body or digest is damaged.  What an archive holds of
a capture are the different sound copies, however often it has each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.time import render_time
from tidelog.llm.tables import discard, stored

FAN_OUT = 16
LINE, GAP = "\r\n", "\r\n\r\n"
RECORD_ID = "urn:capture:"


def write_warc(captures: DataFrame, path: str) -> None:
    """Write captures (record_id, url, captured, digest, body) as WARC ``resource`` records; null fields are left out."""
    date = F.when(F.col("captured").isNotNull(), F.concat(F.translate(render_time(F.col("captured")), " ", "T"), F.lit("Z")))
    fields = {"WARC-Type": F.lit("resource"), "WARC-Record-ID": F.concat(F.lit(f"<{RECORD_ID}"), "record_id", F.lit(">")),
              "WARC-Target-URI": F.col("url"), "WARC-Date": date, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
              "Content-Length": F.octet_length("body").cast("string")}
    head = F.concat_ws(LINE, F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    record = F.concat(F.encode(F.concat(head, F.lit(GAP)), "UTF-8"), F.coalesce("body", F.lit(b"")))
    captures.select(record.cast("string")).write.option("lineSep", GAP).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The captures in WARC files, compressed or not, in the form that ``write_warc`` takes.

    Spark splits large files between records.  A body that itself holds the
    start of a record ends there, and so counts as damaged.
    """
    records = spark.read.option("lineSep", f"{GAP}WARC/").text(path)
    head = F.substring_index("value", GAP, 1)

    def field(name: str, form: str = ".*") -> Column:
        pattern = f"(?im)^{name}: *({form})"
        return F.when(head.rlike(pattern), F.regexp_extract(head, pattern, 1))

    start, length = F.octet_length(head) + len(GAP) + 1, field("Content-Length", "[0-9]+").cast("int")
    return records.select(
        field("WARC-Record-ID", f"<{RECORD_ID}[0-9]+").substr(F.lit(len(RECORD_ID) + 2), F.lit(20)).cast("bigint").alias("record_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Date").try_cast("timestamp").alias("captured"),
        field("WARC-Payload-Digest", "sha256:.*").substr(F.lit(len("sha256:") + 1), F.lit(1 << 20)).alias("digest"),
        F.substring(F.col("value").cast("binary"), start, length).alias("body")).where("record_id IS NOT NULL")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive stored as a Parquet table (``*.parquet``) or, else, as WARC files."""
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_warc(spark, path)


def copies(archive: DataFrame) -> DataFrame:
    """``record_id``, whether the copy is ``sound``, and a hash of its ``content``, of every stored copy."""
    sound = F.coalesce(F.lower("digest") == F.sha2("body", 256), F.lit(False))
    url = F.coalesce(F.concat(F.octet_length("url").cast("string"), F.lit(":"), "url"), F.lit("-"))
    content = F.sha2(F.concat_ws("|", url, F.coalesce(F.unix_micros("captured").cast("string"), F.lit("-")), F.sha2("body", 256)), 256)
    return archive.select("record_id", sound.alias("sound"), F.when(sound, content).alias("content"))


def hash_tree(found: DataFrame) -> list[DataFrame]:
    """Tables of ``node`` and ``hash``: captures first, by id, then ranges of 16 nodes, up to ranges of 16^5 captures."""
    contents = found.where("sound").select("record_id", "content").distinct()
    hashes = F.sha2(F.array_join(F.array_sort(F.collect_list("content")), "|"), 256)
    levels = [stored(contents.groupBy(F.col("record_id").alias("node")).agg(hashes.alias("hash")), "capture_hashes")]
    for _ in range(5):
        below = F.array_sort(F.collect_list(F.struct("node", "hash")))
        together = F.array_join(F.transform(below, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), "|")
        above = levels[-1].groupBy(F.floor(F.col("node") / FAN_OUT).alias("range")).agg(F.sha2(together, 256).alias("hash"))
        levels.append(stored(above.withColumnRenamed("range", "node"), "range_hashes"))
    return levels


def differing_captures(ours: list[DataFrame], theirs: list[DataFrame]) -> DataFrame:
    """``record_id`` of the captures that two trees don't have alike, found from the roots down."""
    open_nodes = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if open_nodes is not None:  # only below ranges that differ
            a, b = (side.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(open_nodes, "parent", "left_semi") for side in (a, b))
        unequal = a.select("node", F.col("hash").alias("ours")).join(b.select("node", F.col("hash").alias("theirs")), "node", "full").where(
            ~F.col("ours").eqNullSafe(F.col("theirs")))
        open_nodes = stored(unequal.select(F.col("node").alias("parent")), "open_ranges")
    return open_nodes.withColumnRenamed("parent", "record_id")


def audit_replica(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Captures that have a damaged copy in either archive, or that the two don't hold alike.

    Returns ``record_id``, the numbers of sound and damaged copies in each
    archive, and whether both hold the ``same`` (and anything) of the capture.
    """
    sides = {"archive": stored(copies(archive), "copies"), "replica": stored(copies(replica), "copies")}
    trees = [hash_tree(found) for found in sides.values()]
    different = differing_captures(*trees).withColumn("differs", F.lit(True))
    both = sides["archive"].withColumn("side", F.lit("archive")).unionByName(sides["replica"].withColumn("side", F.lit("replica")))
    counts = both.groupBy("record_id").agg(*[
        F.count_if((F.col("side") == side) & (F.col("sound") == sound)).alias(f"{side}_{name}")
        for side in sides for sound, name in ((True, "sound"), (False, "damaged"))])
    discard(*(level for tree in trees for level in tree))
    listed = counts.join(different, "record_id", "left").where("differs OR archive_damaged > 0 OR replica_damaged > 0")
    return listed.select(*counts.columns, (F.col("differs").isNull() & (F.col("archive_sound") > 0)).alias("same"))


def replica_audit(spark: SparkSession, data_dir: str, archive: str = "web_archive.parquet",
                  replica: str = "web_archive_replica.parquet") -> DataFrame:
    """What has to be repaired in a folder's web archive or its replica."""
    return audit_replica(*[read_archive(spark, f"{data_dir.rstrip('/')}/{name}") for name in (archive, replica)])
