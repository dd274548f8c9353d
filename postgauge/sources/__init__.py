"""Readers, decoders and writers for every input and output format."""
