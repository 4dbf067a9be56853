"""Readers and decoders that turn raw inputs into the common edge layout, plus sinks."""
