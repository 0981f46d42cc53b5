"""Structured Streaming jobs over appended order-line and stock-count files.

Each job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and writes through a sink that makes a restart
neither lose nor repeat output.
"""
