-- Usable rest frames inside segments lasting more than 30 seconds.
SELECT u.*
FROM {{_usable_rest_frames}} u
SEMI JOIN {{rest_segments}} s ON u.vin = s.vin AND u.day = s.day AND u.segment = s.segment
