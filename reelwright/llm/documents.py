"""Helpers for applying text edits to documents while preserving their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY_BYTES = 48


def document_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Rows equal in id and text share it."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edited_text: Column
) -> DataFrame:
    """Replace ``text`` with ``edited_text`` in the rows of ``docs`` whose key matches a ``document`` in ``edits``."""
    text = (
        F.when(edits["document"].isNull(), docs["text"])
        .otherwise(edited_text)
        .alias("text")
    )
    joined = docs.join(edits, document_key(docs) == edits["document"], "left")
    return joined.select(
        *(
            text if name == "text" else docs[f"`{name.replace('`', '``')}`"]
            for name in docs.columns
        )
    )


def remove_at_positions(array: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from ``array``, in time linear in the two arrays' sizes."""

    def remove_elements(values: Column) -> Column:
        remaining_indices = F.array_except(
            F.transform(values, lambda _, i: i), positions
        )
        return F.transform(remaining_indices, lambda i: values[i])

    # Bind the array to a lambda argument so it is evaluated once rather than once per element.
    return F.transform(F.array(array), remove_elements)[0]
