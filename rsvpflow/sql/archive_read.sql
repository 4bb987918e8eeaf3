-- The archive's lines as 23 text fields.
SELECT * FROM rsvp_archive
