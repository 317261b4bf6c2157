"""Dump folders as DataFrames: entries, routing, records and header binding.

A dump is a folder of delimited text files, one delimiter for the whole dump.
Everything here works on a *lines* DataFrame with the columns

    dump_id, file_name, line_no, delimiter, line

(one physical text line per row, ``line_no`` 1-based within its file). It is
produced by ``read_dump_files`` from real folders, or given directly as a
table. From it:

* ``entries``  - one row per file of a dump with its delimiter;
* ``route``    - which entries are data files of which label, and why the
                 others are skipped;
* ``records``  - logical records: a quoted value may span lines, so a record
                 is one or more lines. Where records start is found by an
                 ordered scan over each file, done in two levels (within blocks
                 of lines, then across blocks) so that no file, however large,
                 is handled by a single task;
* ``headers`` / ``data_records`` - the first record of each file, and the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.functions import csvtext
from graphcrate.graph import KEY_COLUMNS

FILE = ["dump_id", "file_name"]
LINES_COLUMNS = ["dump_id", "file_name", "line_no", "delimiter", "line"]

# Lines per block of the two-level ordered scan. A block is sorted by one task,
# so this bounds the rows one task sorts per block.
BLOCK_LINES = 1 << 16

# Lines per bitmap of marked lines; Spark's bitmaps have this many bits.
BITMAP_LINES = 1 << 15

SKIP_REASONS = ("nested", "not_csv", "bad_name", "unknown_kind")


# --- entries and routing -----------------------------------------------------


def entries(lines: DataFrame) -> DataFrame:
    """Distinct files of every dump: dump_id, file_name, delimiter, n_lines."""
    return lines.groupBy(*FILE).agg(
        F.first("delimiter", ignorenulls=True).alias("delimiter"),
        F.max("line_no").alias("n_lines"),
    )


def _label_parts(name: Column) -> Column:
    return F.split(name, "__", -1)


def route(files: DataFrame) -> DataFrame:
    """Add kind, space, label (for data files) and reason (for skipped entries).

    A file directly in the dump is a data file when its name ends in
    lower-case ``.csv`` and the name without that suffix splits on ``__`` into
    exactly three non-empty parts, the first ``tag`` or ``edge``. A file
    directly inside a direct subfolder is a data file when its name ends in
    ``.csv`` and the subfolder's name splits that way. Every other entry gets
    the first reason that applies: ``nested``, ``not_csv``, ``bad_name``,
    ``unknown_kind``.
    """
    parts = F.split(F.col("file_name"), "/", -1)
    depth = F.size(parts)
    name = F.element_at(parts, -1)
    is_csv = name.endswith(".csv")
    stem = F.expr("substring(element_at(split(file_name, '/', -1), -1), 1, length(element_at(split(file_name, '/', -1), -1)) - 4)")
    source = F.when(depth == 1, stem).when(depth == 2, F.element_at(parts, 1))
    lp = _label_parts(source)
    three = (F.size(lp) == 3) & F.forall(lp, lambda p: F.length(p) > 0)
    kind_ok = F.element_at(lp, 1).isin("tag", "edge")
    reason = (
        F.when(depth > 2, F.lit("nested"))
        .when((depth == 2) & ~(three & kind_ok), F.lit("nested"))
        .when(~is_csv, F.lit("not_csv"))
        .when(~three, F.lit("bad_name"))
        .when(~kind_ok, F.lit("unknown_kind"))
    )
    routed = reason.isNull()
    return files.withColumns(
        {
            "kind": F.when(routed, F.element_at(lp, 1)),
            "space": F.when(routed, F.element_at(lp, 2)),
            "label": F.when(routed, F.element_at(lp, 3)),
            "reason": reason,
        }
    )


DELIMITERS = (",", "|", "\t", ";")


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Each dump's delimiter, from its files' headers alone: dump_id, delimiter, n_files.

    A delimiter fits a data file if splitting the first line with it gives the
    key columns of the file's kind as whole fields. The dump's delimiter is the
    only one of ``DELIMITERS`` that fits all its data files; it is null if there
    is no such one. Only first lines are split, and ``lines`` needs no delimiter.
    """
    first = route(lines.where("line_no = 1").select(*FILE, "line"))
    routed = F.col("reason").isNull()

    def fits(sep: str) -> Column:
        fields = csvtext.split_fields(F.col("line"), sep)
        named = {kind: F.size(F.array_except(F.array(*map(F.lit, keys)), fields)) == 0 for kind, keys in KEY_COLUMNS.items()}
        return F.coalesce(F.bool_and(F.when(routed, F.when(F.col("kind") == "tag", named["tag"]).otherwise(named["edge"]))), F.lit(False))

    per_dump = first.groupBy("dump_id").agg(F.count_if(routed).alias("n_files"), F.array(*[F.when(fits(sep), F.lit(sep)) for sep in DELIMITERS]).alias("fit"))
    fit = F.array_compact("fit")
    return per_dump.select("dump_id", F.when(F.size(fit) == 1, F.element_at(fit, 1)).alias("delimiter"), "n_files")


# --- records -----------------------------------------------------------------


def _prefix_windows():
    blk = Window.partitionBy(*FILE, "blk").orderBy("line_no")
    upto = blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_file = Window.partitionBy(*FILE).orderBy("blk")
    return blk, upto, per_file


def records(lines: DataFrame, resume: bool = False) -> DataFrame:
    """Group physical lines into logical records.

    Returns dump_id, file_name, blk (block of the record's first line),
    line_no (line where the record starts), delimiter, text (its lines
    joined with LF) and damaged (a quoted field of it never closes).

    A field that never closes takes the rest of its file into its record.
    With ``resume`` the record ends with the line that opens the field, and
    the next line starts a new one: a stray quote costs one record, and no
    task joins more lines than a real record has.

    A line without a quote leaves the quote state as it is. So only lines with
    one are ordered and followed (see ``_shared_lines``), which gives the lines
    of all records that are damaged or span lines. Those are put together;
    every other line is a record by itself and is neither sorted nor grouped.
    To tell them apart, every task gets one bit for each line of files with such
    records, so that the lines themselves needn't be moved, however many there are.
    """
    # Keys are made non-nullable so that no inferred null filter makes the uses of the lines differ.
    x = lines.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FILE],
        F.coalesce(F.col("line_no"), F.lit(0)).alias("line_no"),
        "delimiter",
        "line",
    )
    shared = _shared_lines(x, resume)
    place = [*FILE, "line_no"]
    x, in_shared = _marked(x, shared)
    block = lambda n: F.coalesce(F.floor((F.col(n) - 1) / BLOCK_LINES), F.lit(0)).alias("blk")
    alone = x.where(~in_shared).select(*FILE, block("line_no"), "line_no", "delimiter", F.col("line").alias("text"), F.lit(False).alias("damaged"))
    grouped = x.where(in_shared).join(shared, place).groupBy(*FILE, "rec").agg(
        F.first("delimiter").alias("delimiter"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        F.max_by("e", "line_no").alias("open_at_end"),
        F.max("damaged").alias("damaged"),
    )
    # A quote still open at the end of the file runs to the end, final LF included.
    text = F.concat(
        F.array_join(F.transform("parts", lambda t: t["line"]), "\n"),
        F.when(F.col("open_at_end"), F.lit("\n")).otherwise(F.lit("")),
    )
    return alone.unionByName(
        grouped.select(*FILE, block("rec"), F.col("rec").alias("line_no"), "delimiter", text.alias("text"), (F.col("damaged") | F.col("open_at_end")).alias("damaged"))
    )


def _marked(lines: DataFrame, marked: DataFrame) -> tuple[DataFrame, Column]:
    """``lines`` with a condition that holds for those whose file and line number are in ``marked``."""
    bitmap, bit = F.floor(F.col("line_no") / BITMAP_LINES), F.pmod("line_no", F.lit(BITMAP_LINES))
    bits = marked.groupBy(*FILE, bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_marked = F.when(F.col("bits").isNull(), False).otherwise(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return lines.withColumn("bitmap", bitmap).join(F.broadcast(bits), [*FILE, "bitmap"], "left"), is_marked


def _shared_lines(lines: DataFrame, resume: bool) -> DataFrame:
    """Lines of damaged records and of those that span lines: dump_id, file_name, line_no, rec, e, damaged.

    ``rec`` is the line that the record starts on; ``e`` tells whether a quoted
    field is still open after the line.

    Each line with a quote is classified by what it does to the quote state:
    read from a record start (``a``) or from inside a quoted field (``b``), does
    it end inside a quote? That makes the line a function on two states:
    identity, flip, or a constant. The state at the start of a line is the
    composition of all functions before it in its file, kept as (last constant,
    parity of flips since). One windowed pass per block of lines computes, for
    both possible states at the block start, each line's state and the last
    record start so far. A small table of blocks then resolves the real state
    at each block start across the file, and is joined back.

    With ``resume``, a field left open by a line closes if any later line of the
    file holds the end of one; so the last such line of each file, found with
    the table of blocks, is where reading changes from following quotes to
    taking line by line.
    """
    blk_w, upto, per_file = _prefix_windows()
    # Lines are shuffled to their (file, block) first, so that the table of
    # blocks and the lines joined with it plan the same exchange. What a line does
    # to the quote state is found before, so its text stays where it is.
    x = lines.where(F.col("line").contains('"')).select(
        *FILE,
        "line_no",
        F.coalesce(F.floor((F.col("line_no") - 1) / BLOCK_LINES), F.lit(0)).alias("blk"),
        csvtext.opens_quote_from_record_start(F.col("line"), F.col("delimiter")).alias("a"),
        csvtext.opens_quote_from_inside(F.col("line"), F.col("delimiter")).alias("b"),
        (csvtext.closes_quote(F.col("line")) if resume else F.lit(False)).alias("closes"),
    )
    x = x.repartition(*FILE, "blk").select("*", F.lead("line_no").over(blk_w).alias("next_quote"))
    a, b = F.col("a"), F.col("b")
    # g: 0 identity, 1 flip, 2 constant "outside", 3 constant "inside".
    g = F.when(a == b, a.cast("int") + 2).when(a, F.lit(1)).otherwise(F.lit(0))
    x = x.select("*", g.alias("g"), F.sum(F.when(g == 1, 1).otherwise(0)).over(upto).alias("cf"))
    x = x.select(
        "*",
        F.last(
            F.when(F.col("g") >= 2, F.struct((F.col("g") - 2).alias("v"), F.col("cf").alias("cf"))),
            ignorenulls=True,
        )
        .over(upto)
        .alias("lc"),
    )
    # Composition of the block's lines up to and including this one, then the
    # one before it (null: identity).
    p = F.when(
        F.col("lc").isNotNull(), 2 + ((F.col("lc.v") + F.col("cf") - F.col("lc.cf")) % 2)
    ).otherwise(F.col("cf") % 2)
    x = x.select("*", p.alias("p"), F.lag(p).over(blk_w).alias("p_prev"))

    def apply(start: int) -> Column:
        return (
            F.when(F.col("p_prev").isNull(), F.lit(start))
            .when(F.col("p_prev") >= 2, F.col("p_prev") - 2)
            .otherwise((F.col("p_prev") + start) % 2)
        )

    x = x.select(
        "*",
        apply(0).alias("s_if0"),
        apply(1).alias("s_if1"),
        F.last(F.when(apply(0) == 0, F.col("line_no")), ignorenulls=True).over(upto).alias("ls_if0"),
        F.last(F.when(apply(1) == 0, F.col("line_no")), ignorenulls=True).over(upto).alias("ls_if1"),
    )

    blocks = x.groupBy(*FILE, "blk").agg(
        F.max_by("p", "line_no").alias("bp"),
        F.min("line_no").alias("first_quote"),
        F.max(F.when(F.col("s_if0") == 0, F.col("line_no"))).alias("last0"),
        F.max(F.when(F.col("s_if1") == 0, F.col("line_no"))).alias("last1"),
        F.max(F.when(F.col("closes"), F.col("line_no"))).alias("close"),
    )
    upto_b = per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_b = per_file.rowsBetween(Window.unboundedPreceding, -1)
    bflip = F.when(F.col("bp") == 1, 1).otherwise(0)
    blocks = blocks.select("*", F.sum(bflip).over(upto_b).alias("cbf"), F.max("close").over(Window.partitionBy(*FILE)).alias("last_close"))
    lcb = F.last(
        F.when(F.col("bp") >= 2, F.struct((F.col("bp") - 2).alias("v"), F.col("cbf").alias("cbf"))),
        ignorenulls=True,
    ).over(before_b)
    blocks = blocks.select(
        *FILE, "blk", "last0", "last1", "last_close", F.lead("first_quote").over(per_file).alias("next_blk"), F.coalesce(F.sum(bflip).over(before_b), F.lit(0)).alias("cbf_before"), lcb.alias("lcb")
    )
    s0 = F.when(
        F.col("lcb").isNotNull(), (F.col("lcb.v") + F.col("cbf_before") - F.col("lcb.cbf")) % 2
    ).otherwise(F.col("cbf_before") % 2)
    last_start = F.when(s0 == 0, F.col("last0")).otherwise(F.col("last1"))
    blocks = blocks.select(*FILE, "blk", s0.alias("s0"), F.max(last_start).over(before_b).alias("prev"), "last_close", "next_blk")

    x = x.join(blocks, [*FILE, "blk"])
    zero = F.col("s0") == 0
    s = F.when(zero, F.col("s_if0")).otherwise(F.col("s_if1"))
    rec = F.coalesce(F.when(zero, F.col("ls_if0")).otherwise(F.col("ls_if1")), F.col("prev"))
    if resume:
        last_close = F.coalesce("last_close", F.lit(0))
        alone = F.col("line_no") > last_close
        s, rec = F.when(alone, F.lit(0)).otherwise(s), F.when(alone, F.col("line_no")).otherwise(rec)
    # e: still inside a quote after this line?
    e = F.when(s == 0, F.col("a")).otherwise(F.col("b"))
    damaged = F.lit(False)
    if resume:
        damaged, e = e & (F.col("line_no") >= last_close), e & (F.col("line_no") < last_close)
    x = x.select(*FILE, "line_no", rec.alias("rec"), e.alias("e"), damaged.alias("damaged"), F.coalesce("next_quote", "next_blk").alias("next"))
    x = x.where((F.col("rec") != F.col("line_no")) | F.col("e") | F.col("damaged"))
    if not resume:
        # A field that never closes runs to the end of its file.
        x = x.join(lines.groupBy(*FILE).agg((F.max("line_no") + 1).alias("end")), FILE).withColumn("next", F.coalesce("next", "end"))
    # Lines up to the next quote lie in the field that is open.
    until = F.when(F.col("e"), F.col("next") - 1).otherwise(F.col("line_no"))
    return x.select(*FILE, F.explode(F.sequence("line_no", until)).alias("line_no"), "rec", "e", "damaged")


def parse(recs: DataFrame) -> DataFrame:
    """Add ``fields`` (array of values) to records."""
    return recs.withColumn("fields", csvtext.split_fields(F.col("text"), F.col("delimiter")))


def headers(parsed: DataFrame) -> DataFrame:
    """First record of every file: dump_id, file_name, header (array of names), bad_header (it is damaged)."""
    return parsed.filter(F.col("line_no") == 1).select(*FILE, F.col("fields").alias("header"), F.col("damaged").alias("bad_header"))


def with_headers(parsed: DataFrame, header_filter: Column | None = None) -> DataFrame:
    """Data records with their file's header.

    Headers are one row per file, so they go to every task and the records stay
    where they are, however many of them one file holds. Records of files whose
    header fails ``header_filter`` are dropped.
    """
    hdr = headers(parsed)
    if header_filter is not None:
        hdr = hdr.filter(header_filter)
    return data_records(parsed).join(F.broadcast(hdr), FILE)


def data_records(parsed: DataFrame) -> DataFrame:
    """Every record after the header."""
    return parsed.filter(F.col("line_no") > 1)


# --- reading real folders ----------------------------------------------------


def _decoded(path: Column) -> Column:
    """A file path as it is named in the store; Spark gives it with spaces and such percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def list_dump_files(spark: SparkSession, path: str, dump_id: str | None = None) -> DataFrame:
    """Every file of one dump folder (or one file): dump_id, file_name, length.

    Lists through the binary file source without reading file contents.
    Fails when the path does not exist.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"dump path does not exist: {path}")
    root = _qualified(spark, path)
    single = not storage.is_dir(spark, path)
    base = root.rsplit("/", 1)[0] if single else root
    if dump_id is None:
        dump_id = base.rsplit("/", 1)[-1]
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(_decoded(F.col("_metadata.file_path")).alias("path"), "length")
    )
    rel = F.expr(f"substring(path, {len(base) + 2})")
    return df.select(F.lit(dump_id).alias("dump_id"), rel.alias("file_name"), "length")


def _numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with the path of their file and their number in it."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            _decoded(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    splits = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    w = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "split", "first", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")
    )
    number = (F.col("offset") + F.col("seq") - F.col("first") + 1).alias("line_no")
    return raw.join(splits, ["path", "split"]).select("path", number, "line")


def read_single_files(spark: SparkSession, paths: list[str], sep: str) -> DataFrame:
    """Physical lines of files given by their own paths; ``dump_id`` is the name of the folder each lies in."""
    parts = F.split("path", "/")
    return _numbered_lines(spark, paths).select(
        F.element_at(parts, -2).alias("dump_id"), F.element_at(parts, -1).alias("file_name"), "line_no", F.lit(sep).alias("delimiter"), "line"
    )


def read_dump_files(spark: SparkSession, path: str, sep: str, dump_id: str | None = None) -> DataFrame:
    """Physical lines of one dump folder (or one file) as a lines DataFrame.

    Only LF ends a line (a CR belongs to the line's text). Line numbers come
    from each split's start offset and the row order inside the split, summed
    over the earlier splits of the same file; no file is read by one task
    unless it is a single split.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"dump path does not exist: {path}")
    root = _qualified(spark, path)
    single = not storage.is_dir(spark, path)
    base = root.rsplit("/", 1)[0] if single else root
    if dump_id is None:
        dump_id = base.rsplit("/", 1)[-1]
    lines = _numbered_lines(spark, path)
    rel = F.expr(f"substring(path, {len(base) + 2})")
    return lines.select(
        F.lit(dump_id).alias("dump_id"),
        rel.alias("file_name"),
        "line_no",
        F.lit(sep).alias("delimiter"),
        "line",
    )
