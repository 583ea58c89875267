"""Readers of the inputs and the JSON documents they carry, plus file sinks."""
