"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents and returns a DataFrame. Conventions they share:

* a *word* is a run of characters other than the ASCII white space U+0020 and U+0009 to U+000D;
* a NULL text counts as an empty text, and an empty table gives an empty result;
* repeated rows and repeated ids are treated as separate documents unless an operator says otherwise;
* columns an operator does not know pass through; one that has the name of an output column is replaced.
"""
