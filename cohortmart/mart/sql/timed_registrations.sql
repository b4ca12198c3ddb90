-- Registrations for known events, with the event's start.
SELECT registrations.*, starts_at FROM registrations JOIN calendar ON id = event_id
