"""The job's logic kept current over arriving files with Structured Streaming.

Sources are folders of Parquet files read in arrival order, one file per
micro-batch by default. Every query keeps its progress in a checkpoint folder,
so a stopped query resumes where it left off, and writes its output so that a
replayed micro-batch neither loses nor duplicates rows.
"""
