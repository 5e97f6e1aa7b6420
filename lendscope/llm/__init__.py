"""Operators for preparing a document corpus as language model training data.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these rules:

* Null text is treated as empty. Texts are processed whole, so task memory scales with the longest text.
* Per-document operators return a result for every row, including duplicates and rows with a null id.
* Cross-document operators use the id as the document key: rows with a null id are dropped, and rows that
  share an id are deduplicated by keeping the one whose text sorts last.
* Operators that return documents pass other columns through unchanged, unless an output column has the same name.
* Empty input produces an empty result with the usual schema.
"""
