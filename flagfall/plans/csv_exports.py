"""Schema inference for CSV exports stored as raw lines in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources import csv_files
from flagfall.sources.tables import read_table

DECIMAL_NUMERAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# CTEs that split lines into fields: `headers` for each file's first line, `bodies` for its remaining non-blank lines.
WITH_CSV_FIELDS = """
WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ] AS fields
    FROM trip_csv_lines
), headers AS (SELECT file_name, fields AS names FROM split WHERE is_header
), bodies AS (SELECT file_name, fields FROM split WHERE NOT is_header AND trim(line_text, ' ') <> '')"""

NARROWEST_TYPE_OF_CELLS = f"""
CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(cell, '{DECIMAL_NUMERAL}|NaN')) THEN 'double'
    WHEN bool_and(cell = coalesce(try_strptime(cell, '%Y-%m-%d %H:%M:%S')::TEXT, '') AND cell LIKE '%:%')
        THEN 'timestamp'
    ELSE 'string' END"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types from all its records, to expose schema drift."""
    files = csv_files.csv_files_from_lines(
        read_table(spark, data_dir, "trip_csv_lines")
    )
    return csv_files.infer_csv_schema(files).withColumnRenamed("file", "file_name")


INFER_CSV_SCHEMA_SQL = f"""{WITH_CSV_FIELDS}, cells AS (
    SELECT file_name, position, column_name, fields[position] AS cell
    FROM (SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM headers)
    LEFT JOIN bodies USING (file_name)
)
SELECT file_name, position, column_name, {NARROWEST_TYPE_OF_CELLS} AS data_type, count(cell) AS n_values
FROM cells GROUP BY 1, 2, 3
"""
