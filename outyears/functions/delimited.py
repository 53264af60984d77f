"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader matches columns by position across the files in a scan. Release files have
different schemas, so it would assign amounts to the wrong year. These expressions allow each record
to be parsed against its own file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "NA"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field may start with a quoted section containing commas, line breaks and escaped quotes ("").
# Possessive quantifiers prevent backtracking, so long records cannot overflow the stack.
_FIELD_PATTERN = r'(?:[ \t]*+"[^"]*+(?:""[^"]*+)*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n?"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping the byte order mark and empty lines."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD_PATTERN), 1)


def extract_csv_header(text: Column) -> Column:
    """Return the first record of the CSV text."""
    return F.regexp_extract(_strip_bom(text), _RECORD_PATTERN, 1)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, trimming spaces and tabs. Empty and ``NA`` become null."""
    return parse_field_values(split_raw_fields(record))


def parse_field_values(fields: Column) -> Column:
    values = F.transform(fields, lambda field: F.btrim(_unquote(field), F.lit(" \t")))
    return F.transform(
        values, lambda value: F.when((value != "") & (value != NULL_MARKER), value)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    terminated = F.concat(_strip_carriage_return(record), F.lit(","))
    return F.regexp_extract_all(terminated, F.lit(rf"[ \t]*+({_FIELD_PATTERN}),"), 1)


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _strip_carriage_return(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, r'\A"|"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
