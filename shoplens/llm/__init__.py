"""Text-corpus operators: token files and counts, language models, deduplication, quality and packing.

Every operator takes a DataFrame with a ``doc_id`` and a ``text`` column (other
columns are ignored unless an operator says so) and works on whole texts. A null
text counts as an empty one. Intermediate tables go to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs only its own tasks.

``queries`` applies each operator to the ``documents`` table of a tables folder.
"""
