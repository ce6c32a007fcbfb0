"""Readers, decoders and writers for the archive, the message log and stored tables."""
