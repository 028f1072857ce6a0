"""Text extraction for binary document formats that Spark does not support natively."""

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from fitrank.sources.documents.docx import docx_text
from fitrank.sources.documents.legacy_word import legacy_word_text

READERS = {"docx": docx_text, "doc": legacy_word_text}


def _try_extract_text(ending: str, content: bytes | None) -> str | None:
    if content is None:
        return None
    try:
        return READERS[ending](content)
    except Exception:
        # Uploads are untrusted, and a corrupt archive can raise almost any exception.
        return None


@pandas_udf(StringType())
def document_text(endings: pd.Series, contents: pd.Series) -> pd.Series:
    """Extract each file's text based on its extension. Return null on failure or null content."""
    return pd.Series(map(_try_extract_text, endings, contents), dtype=object)
