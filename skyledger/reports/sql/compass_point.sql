-- An expression: the compass point of `wind_direction_deg`.
coalesce({{compass_points}}[(floor((wind_direction_deg + 11.25) / 22.5)::BIGINT & 15) + 1], '')
