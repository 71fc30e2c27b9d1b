"""Byte-pair tokenizers compiled into finite-state machines."""
