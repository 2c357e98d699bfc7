"""Readers and writers: stored tables, XML files, CSV history, the message topic and
model checkpoints."""
