"""rsvpflow: Spark jobs for a stream of event RSVP messages.

The package parses and validates the JSON messages of an RSVP message bus,
keeps the latest state of every RSVP, logs per-batch venue counts, archives
every record as a text line and finds each event day's most frequent topic
keyword. Everything is expressed with DataFrames, Spark SQL expressions and
Structured Streaming so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
