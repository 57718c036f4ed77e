"""Readers and writers: received exports and the ticket table."""
