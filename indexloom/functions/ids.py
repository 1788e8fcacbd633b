"""Document ids."""

from pyspark.sql import Column
from pyspark.sql.functions import md5, octet_length, when

# The longest id that search backends accept, in UTF-8 bytes.
MAX_ID_BYTES = 512


def doc_id(record_id: Column) -> Column:
    """Return the record id as a string, or its MD5 hash if it exceeds `MAX_ID_BYTES`.

    Writes and deletes share this function, so a long id and its hash identify the same document.
    """
    id_string = record_id.cast("string")
    return when(octet_length(id_string) > MAX_ID_BYTES, md5(id_string)).otherwise(
        id_string
    )
