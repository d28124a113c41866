"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LABEL_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.-]*\z"
_HEX_PREFIX = "~"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only. ``upper`` would also fold accented letters and expand some."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def to_folder_label(text: Column) -> Column:
    """Hex-encode text that is unsafe as a partition directory name; leave safe names unchanged.

    Spark reads an empty partition value back as null, and special character handling varies by
    file system.
    """
    return F.when(text.rlike(_SAFE_LABEL_PATTERN), text).otherwise(
        F.concat(F.lit(_HEX_PREFIX), F.hex(text))
    )


def from_folder_label(label: Column) -> Column:
    """Decode a label produced by ``to_folder_label``."""
    decoded = F.unhex(F.substr(label, F.lit(2))).cast("string")
    return F.when(label.startswith(_HEX_PREFIX), decoded).otherwise(label)
