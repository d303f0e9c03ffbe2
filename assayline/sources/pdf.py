"""Extract page content from a corpus of PDF files.

The UDF only decodes bytes into lines and strings. Table detection and all later steps are Spark transformations.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from assayline.sources.pdf_marks import Decoder, PageMarks, decode_pages

_PAGES_TYPE = pa.list_(
    pa.struct(
        {
            "rules": pa.list_(
                pa.struct(dict.fromkeys(("x0", "y0", "x1", "y1"), pa.float64()))
            ),
            "strings": pa.list_(
                pa.struct({"x": pa.float64(), "y": pa.float64(), "text": pa.string()})
            ),
            "font_of": pa.list_(pa.int32()),
            "fonts": pa.list_(pa.string()),
        }
    )
)
_BATCH_BYTES = 1 << 20
_BATCH_FILES = 256


def decode_pdf_pages(
    pdf_bytes: Column, last_page: int | None = None, decoder: Decoder = decode_pages
) -> Column:
    """Decode each page up to ``last_page`` into :class:`PageMarks`, or return null if the file is unreadable.

    Decoded pages are many times larger than the compressed file, so the UDF emits them in batches of about 1 MiB.
    """

    def try_decode(data: bytes | None) -> list[PageMarks] | None:
        try:
            return decoder(data or b"", last_page)
        except ValueError:
            return None

    @F.arrow_udf(from_arrow_type(_PAGES_TYPE))
    def decode_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for files in batches:
            yield from _in_small_batches(
                pa.array([try_decode(file.as_py())], _PAGES_TYPE) for file in files
            )

    return decode_files(pdf_bytes)


def _in_small_batches(documents: Iterable[pa.Array]) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for document in documents:
        buffer.append(document)
        buffered_bytes += document.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_FILES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
