"""Operations that prepare text, vectors and crawled pages for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to the standard tables (``documents``, ``pages``, ``embeddings``,
``benchmark``) as functions of ``(spark, data_dir)``.
"""
