-- The tiers, each from its lowest z-score up to the next tier's, with their marker styles.
SELECT * FROM (VALUES
    (1, 'Extreme', 3::DOUBLE, 'inf'::DOUBLE, 4::DOUBLE, 0.8::DOUBLE, '#ff0033', 'Underserved'),
    (2, 'Critical', 2, 3, 3, 0.7, '#ff6600', 'Moderately Served'),
    (3, 'High', 1, 2, 2, 0.6, '#ffff00', 'Adequately Served'),
    (4, 'Moderate', '-inf'::DOUBLE, 1, 1, 0.4, '#00ffff', 'Well Served')
) AS tiers(tier_no, severity, from_z, below_z, radius, opacity, color, label)
