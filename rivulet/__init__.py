"""rivulet: composable Spark DataFrame operators for tables and streams.

Sources read landed tables, message logs, files, sockets and generated ticks;
operators split and count text, decode numeric and JSON payloads, generate
signals and resolve keyed and time-series writes; sinks land results in keyed
tables, time-series stores, text folders and topics.  Every operator is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function that works the same
on a batch table and on a stream.
"""

__version__ = "0.1.0"
