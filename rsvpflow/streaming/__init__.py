"""Structured Streaming jobs over the RSVP bus.

Every job reads the bus as a stream, checkpoints its progress and writes
each micro-batch's output under an ``epoch=<batch id>`` folder that the same
batch replaces when it runs again. A restart therefore resumes from the
checkpoint without losing or doubling output, and readers merge the epoch
folders into the current result.
"""
