"""Readers and writers: stored tables, the entry topic, landed request bodies and the HTTP result sink."""
