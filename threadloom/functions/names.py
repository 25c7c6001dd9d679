"""Column expressions for author names, community names and prefixed identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    sha2,
    try_element_at,
    when,
    xxhash64,
)

# Placeholder name for a deleted account or community.
DELETED = "[deleted]"

COMMENT_PREFIX = "t1_"
THREAD_PREFIX = "t3_"

# Maps the digit in an identifier's ``t<digit>_`` prefix to its entity type.
ID_TYPES = {
    1: "Comment",
    2: "Account",
    3: "Link",
    4: "Message",
    5: "Subreddit",
    6: "Award",
    8: "PromoCampaign",
}
UNKNOWN = "Unknown"

HASHED_ID_RANGE = 10**9

# File systems limit names to 255 bytes. Leave room for the column name in a partition directory.
_FOLDER_NAME_BYTES = 240
# Characters that Spark escapes in partition directory names, where each takes three bytes.
_ESCAPED_IN_PATHS = r"""[\x00-\x1F\x7F"#%'*/:=?\\^{\[\]]"""


def is_valid_name(column: str) -> Column:
    """Check that an account or community name is neither null nor deleted. Never returns null."""
    return col(column).isNotNull() & (col(column) != DELETED)


def valid_name_or_null(column: str) -> Column:
    """Replace deleted names with null so that aggregates ignore them."""
    return when(is_valid_name(column), col(column))


def id_type_code(identifier: Column) -> Column:
    """Extract the digit from a ``t<digit>_`` prefix, or return 0 if there is no prefix."""
    digit = regexp_extract(identifier, r"\At([0-9])_", 1)
    return when(digit != "", digit.cast("int")).otherwise(0)


def id_type_name(code: Column) -> Column:
    """Map a type code to its entity type name."""
    type_names = create_map(
        *(lit(part) for entry in ID_TYPES.items() for part in entry)
    )
    return coalesce(try_element_at(type_names, code), lit(UNKNOWN))


def hashed_id(name: Column) -> Column:
    """Hash a name to a deterministic ID of up to nine digits. Collisions are possible."""
    return pmod(xxhash64(name), lit(HASHED_ID_RANGE)).cast("int")


def safe_partition_value(column: str) -> Column:
    """Return a name as a partition value, using its SHA-256 digest if it is too long or contains a NUL byte."""
    name = col(column)
    escaped_length = octet_length(name) + 2 * regexp_count(name, lit(_ESCAPED_IN_PATHS))
    is_too_long = (octet_length(name) > _FOLDER_NAME_BYTES // 3) & (
        escaped_length > _FOLDER_NAME_BYTES
    )
    return when(is_too_long | name.contains("\0"), sha2(name, 256)).otherwise(name)
