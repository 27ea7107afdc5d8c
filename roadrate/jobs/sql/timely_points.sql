-- The points of known drivers whose clock is within a day of their arrival.
SELECT * FROM unique_points
WHERE user_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(received_at)) <= 86400e6
