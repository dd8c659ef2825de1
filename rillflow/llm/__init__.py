"""Preparation of language-model training data on Spark.

Each module holds one operator with a general interface, next to the ready-made job that runs it
over a folder of tables: URL verdicts, quality scores, near-duplicate texts and vectors, exact
vector search, sharding, token files, byte-pair encoding, source mixing and chat formatting.
"""
