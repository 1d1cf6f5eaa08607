"""Validation of gzip content stored in a binary column.

The UDF is a closure that depends only on the standard library, so executors do not need
this package installed.
"""

import codecs
import gzip
import io
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BYTES = 1 << 20
_CORRUPT_FILE_ERRORS = (OSError, EOFError, zlib.error)


def has_gzip_extension(name: Column) -> Column:
    return name.endswith(".gz")


def inspect_gzip(content: Column) -> Column:
    """Return a struct with the decompressed ``n_bytes`` and ``is_utf8``, or an ``error``."""

    def inspect(compressed: bytes) -> tuple[int | None, bool | None, str | None]:
        decoder = codecs.getincrementaldecoder("utf-8")()
        n_bytes, is_utf8 = 0, True

        def try_decode(chunk: bytes) -> bool:
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                return False
            return True

        try:
            with gzip.open(io.BytesIO(compressed)) as file:
                while chunk := file.read(_CHUNK_BYTES):
                    n_bytes += len(chunk)
                    is_utf8 = is_utf8 and try_decode(chunk)
        except _CORRUPT_FILE_ERRORS as error:
            return None, None, repr(error)
        return n_bytes, is_utf8 and try_decode(b""), None

    inspect_udf = F.udf(
        inspect, "n_bytes long, is_utf8 boolean, error string", useArrow=True
    )
    # Mark as nondeterministic so the optimizer does not decompress the file again for each filter.
    return inspect_udf.asNondeterministic()(content)
