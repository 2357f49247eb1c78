"""Structured Streaming jobs that process files as they arrive in the data folder.

Each job takes ``(spark, data_dir, output_dir, pace)``, runs until it has processed all available data
or is stopped, and returns its stored result. Rerunning with the same ``output_dir`` resumes the stream.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
number of keys and is stored off-heap in RocksDB.
"""
