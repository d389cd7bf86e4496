"""Readers and writers: files, managed tables, Kafka-shaped frames, change data, JDBC."""
