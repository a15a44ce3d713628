"""Structured Streaming jobs over landed feeds.

Sources are folders that files land in (or a glob naming landed files); the
file source records in its checkpoint which files it has read, so a job
stopped and restarted on the same checkpoint reads each file once.  With a
Kafka topic, ``rillet.sources.queue.kafka_records`` gives the same record
layout and the offsets live in the same checkpoint.
"""
