"""Read and write word lists: UTF-8 files named ``<kind>-words-<lang>.dat`` with one word per line."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder

KINDS = ("stop", "pos", "neg")

_LIST_PATH_PATTERN = r"/([^/-]+)-words-([^/]*)\.dat(?:/part-[^/]*)?\z"


def read_word_lists(
    spark: SparkSession, input_dir: str, line_separator: str | None = None
) -> DataFrame:
    """Read every word list in ``input_dir`` as ``(lang, kind, word)`` rows, without normalization.

    A list is a single file or a directory of part files with the list's name. Other files are ignored.
    Lines are split on LF, CRLF or CR unless ``line_separator`` specifies one of them.
    """
    lines = spark.read.text(input_dir, lineSep=line_separator, recursiveFileLookup=True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    entries = lines.select(
        F.regexp_extract(path, _LIST_PATH_PATTERN, 2).alias("lang"),
        F.regexp_extract(path, _LIST_PATH_PATTERN, 1).alias("kind"),
        F.col("value").alias("word"),
    )
    return entries.filter(F.col("kind") != "")


def write_word_lists(entries: DataFrame, output_dir: str) -> None:
    """Write ``(lang, kind, word)`` rows to a new directory in the layout that ``read_word_lists`` expects."""
    lines = entries.select(
        F.format_string("%s-words-%s.dat", "kind", "lang").alias("list"), "word"
    )
    lines.sortWithinPartitions("list", "word").write.partitionBy("list").text(
        output_dir
    )
    root = Folder(entries.sparkSession, output_dir)
    for name in root.names("list="):
        (root / f"list={name}").rename_to(root / unquote(name).replace("/", "_"))
