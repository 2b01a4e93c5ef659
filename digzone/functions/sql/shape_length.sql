-- The length of the column `shape`; null if it is void.
CASE WHEN NOT $shape_is_void THEN
    list_sum([sqrt((s.a.x - s.b.x) ** 2 + (s.a.y - s.b.y) ** 2) FOR s IN $shape_segments])
END
