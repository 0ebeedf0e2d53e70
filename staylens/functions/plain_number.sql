-- The double spelled by an optional minus, digits and an optional fraction, else null.
CASE WHEN regexp_full_match($argument, '-?[0-9]+(\.[0-9]+)?') THEN try_cast($argument AS DOUBLE) END
