"""Read delivered CSV files with strict validation, and export tables in the same format."""

from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from paysieve.functions.csv_text import (
    format_field,
    build_header,
    join_fields,
    parse_field,
    split_fields,
)
from paysieve.functions.rules import any_of, first_matching_label
from paysieve.operators.joins import lookup_join
from paysieve.operators.ranking import flag_first_per_group
from paysieve.runtime import files
from paysieve.runtime.parallel import map_concurrently
from paysieve.runtime.workspace import materialize
from paysieve.schemas import (
    ENTITIES,
    REJECTED_LINES_SCHEMA,
    STRING,
    Entity,
    build_schema,
)
from paysieve.sources.tables import read_table, table_path

# Files with quoted line breaks are not splittable, so this caps how much of an export a single task must read.
RECORDS_PER_FILE = 200_000

_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"


class ExportStats(NamedTuple):
    """Counts of all exported records and of multiline records, which the bronze loads do not support."""

    records: int
    multiline_records: int


@dataclass(frozen=True)
class CsvDataset:
    """A set of CSV files: ``lines`` has each ``line`` with its ``file_name``, and ``openings`` has header metadata.

    For each file, ``openings`` holds the hash of its ``first_line`` (null if there is none) and whether it starts with
    a ``byte_order_mark``. Both are fixed-width types, so Spark can aggregate them without a sort.
    """

    lines: DataFrame
    openings: DataFrame

    @classmethod
    def from_line_table(cls, lines_df: DataFrame) -> Self:
        """Build a dataset from files archived as one row per physical line. Any byte order mark is part of the line."""
        first_lines = lines_df.filter(F.col("line_no") == 1).select(
            "file_name", F.xxhash64("line").alias("first_line")
        )
        header_metadata = (
            first_lines.unionByName(
                lines_df.select("file_name"), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(
                F.max("first_line").alias("first_line"),
                F.lit(False).alias("byte_order_mark"),
            )
        )
        return cls(lines_df.select("file_name", "line"), header_metadata)

    @classmethod
    def from_text(cls, text: DataFrame) -> Self:
        """Build a dataset from the output of :func:`read_text`. A large file may be split across many tasks."""
        # The reader silently strips a byte order mark. Detect it from the difference between the file size and the
        # total size of its lines, which is one byte less if the file has no trailing newline.
        size_diff = F.max("file_bytes") - F.sum("line_bytes")
        header_metadata = (
            text.withColumn(
                "position",
                F.when(F.col("in_first_split"), F.monotonically_increasing_id()),
            )
            .groupBy("file_name")
            .agg(
                F.min_by(F.xxhash64("line"), "position").alias("first_line"),
                size_diff.between(
                    _BYTE_ORDER_MARK_BYTES - 1, _BYTE_ORDER_MARK_BYTES
                ).alias("byte_order_mark"),
            )
        )
        return cls(text.select("file_name", "line"), header_metadata)


def read_text(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the files at ``path`` as one row per ``line``, with its ``file_name`` and an ``in_first_split`` flag.

    Lines end with LF or CRLF. Files in subfolders are identified by relative path to avoid name collisions.
    """
    depth = urlsplit(files.qualified(spark, path)).path.count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{0,{depth}}}/", ""
    )
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        # The path is URL-encoded except for plus signs, which would otherwise be decoded as spaces.
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        (F.octet_length("value") + 1).alias("line_bytes"),
        F.when(
            ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN),
            F.col("_metadata.file_size"),
        ).alias("file_bytes"),
    )


def resolve_csv_path(spark: SparkSession, folder: str, entity: Entity) -> str:
    """Return an entity's input path, e.g. the line table ``users_csv``, folder ``users`` or file ``users.csv``."""
    candidate_paths = (
        table_path(folder, entity.delivery),
        f"{folder}/{entity.name}",
        f"{folder}/{entity.name}.csv",
    )
    for path in candidate_paths:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"no delivery of {entity.name}; looked for {', '.join(candidate_paths)}"
    )


def read_csv_dataset(spark: SparkSession, folder: str, entity: Entity) -> CsvDataset:
    """Read an entity's CSV data from ``folder``, whether it is stored as a line table or as text files."""
    path = resolve_csv_path(spark, folder, entity)
    if path == table_path(folder, entity.delivery):
        return CsvDataset.from_line_table(read_table(spark, folder, entity.delivery))
    return CsvDataset.from_text(read_text(spark, spark.read, path))


def parse_and_validate_lines(dataset: CsvDataset, schema: StructType) -> DataFrame:
    """Parse and validate every non-empty line. Pass the result to :func:`get_valid_records` and :func:`rejected_lines`.

    Only files with an invalid header are joined to the lines. That list is materialized first, so Spark knows its
    size and avoids shuffling the lines unless the list is too large to broadcast.
    """
    header = build_header(schema)
    has_invalid_header = F.col("byte_order_mark") | ~F.col("first_line").eqNullSafe(
        F.xxhash64(F.lit(header))
    )
    invalid_files = dataset.openings.filter(has_invalid_header)
    invalid_headers = materialize(
        invalid_files.select(
            "file_name", F.zeroifnull("first_line").alias("wrong_header")
        )
    )
    line = F.col("line")
    raw_values = {
        field.name: F.get("fields", index) for index, field in enumerate(schema)
    }
    parsed_df = (
        lookup_join(
            dataset.lines.filter(line != ""), invalid_headers, "file_name", "left"
        )
        .withColumn("fields", split_fields(line))
        .withColumns(
            {
                field.name: parse_field(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
    )
    non_string_columns = [field.name for field in schema if field.dataType != STRING]
    rejection_reason = first_matching_label(
        {
            "wrong_header": F.col("wrong_header").isNotNull(),
            "repeated_header": line == header,
            "broken_quoting": F.col("fields").isNull(),
            "wrong_field_count": F.size("fields") != len(schema),
            **{
                f"bad_{name}": (raw_values[name] != "") & F.col(name).isNull()
                for name in non_string_columns
            },
        }
    )
    return parsed_df.withColumn("reason", rejection_reason).select(
        *schema.fieldNames(),
        "file_name",
        "reason",
        F.when(F.col("reason").isNotNull(), line).alias("line"),
        F.coalesce(F.col("wrong_header") == F.xxhash64(line), line == header).alias(
            "equals_first_line"
        ),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, each with its ``file_name``."""
    return parsed_df.filter(F.col("reason").isNull()).drop(
        "reason", "line", "equals_first_line"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with file name and reason. Each file's header is excluded, but repeats of it are kept."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    flagged_df = flag_first_per_group(
        rejected_df,
        ["file_name"],
        [F.desc("equals_first_line"), F.asc("line")],
        "leads_file",
    )
    return flagged_df.filter(
        ~(F.col("leads_file") & F.col("equals_first_line"))
    ).select(*REJECTED_LINES_SCHEMA.fieldNames())


def write_csv(rows: DataFrame, folder: str) -> ExportStats:
    """Create or overwrite a folder of UTF-8 CSV files, each with a header row."""
    string_columns = [
        F.col(field.name) for field in rows.schema if field.dataType == STRING
    ]
    multiline_count = F.count_if(
        any_of(
            col.contains(line_break) for col in string_columns for line_break in "\r\n"
        )
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("records"),
        multiline_count.alias("multiline_records"),
    )
    formatted_df = observed_df.select(
        *(format_field(F.col(f.name), f.dataType).alias(f.name) for f in rows.schema)
    )
    formatted_df.write.mode("overwrite").options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # The writer quotes a record that starts with the comment character, so use one that is quoted anyway.
        comment=",",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)
    return ExportStats(**observation.get)


def write_csv_datasets(
    folder: str, users: DataFrame, transactions: DataFrame, events: DataFrame
) -> dict[str, ExportStats]:
    """Export the three tables to one CSV subfolder each, in the layout that :func:`read_csv_dataset` expects."""
    tables = {
        entity.name: df for entity, df in zip(ENTITIES, (users, transactions, events))
    }
    stats = map_concurrently(
        users.sparkSession,
        lambda name: write_csv(tables[name], f"{folder}/{name}"),
        tables,
    )
    return dict(zip(tables, stats))


def read_raw_records(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read the text of each ``record`` that :func:`write_csv_datasets` wrote for an entity, in multiline mode."""
    reader = spark.read.schema(build_schema(**dict.fromkeys(entity.columns, STRING)))
    reader = reader.options(
        header=True, multiLine=True, escape='"', lineSep="\n", mode="FAILFAST"
    )
    raw_df = reader.csv(f"{folder}/{entity.name}")
    return raw_df.select(join_fields(map(F.col, entity.columns)).alias("record"))
