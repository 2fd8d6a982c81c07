"""Lendscope: Spark analytics on how a lending programme's funds were distributed.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and persisted tables, ``plans`` the batch jobs and ``streaming`` their
incremental counterparts. The optional ``llm`` package prepares text for language-model training.
"""

__version__ = "0.2.0"
