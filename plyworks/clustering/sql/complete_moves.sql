-- The moves whose three features are all present and finite.
SELECT * FROM move_rows WHERE white_elo IS NOT NULL AND thinking_s IS NOT NULL AND isfinite(eval)
