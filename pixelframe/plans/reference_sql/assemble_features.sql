WITH grid AS (
  SELECT source, label, [CAST(p0 AS FLOAT), CAST(p1 AS FLOAT), CAST(p2 AS FLOAT), CAST(p3 AS FLOAT), CAST(p4 AS FLOAT), CAST(p5 AS FLOAT), CAST(p6 AS FLOAT), CAST(p7 AS FLOAT), CAST(p8 AS FLOAT), CAST(p9 AS FLOAT), CAST(p10 AS FLOAT), CAST(p11 AS FLOAT), CAST(p12 AS FLOAT), CAST(p13 AS FLOAT), CAST(p14 AS FLOAT), CAST(p15 AS FLOAT), CAST(p16 AS FLOAT), CAST(p17 AS FLOAT), CAST(p18 AS FLOAT), CAST(p19 AS FLOAT), CAST(p20 AS FLOAT), CAST(p21 AS FLOAT), CAST(p22 AS FLOAT), CAST(p23 AS FLOAT), CAST(p24 AS FLOAT), CAST(p25 AS FLOAT), CAST(p26 AS FLOAT), CAST(p27 AS FLOAT), CAST(p28 AS FLOAT), CAST(p29 AS FLOAT), CAST(p30 AS FLOAT), CAST(p31 AS FLOAT), CAST(p32 AS FLOAT), CAST(p33 AS FLOAT), CAST(p34 AS FLOAT), CAST(p35 AS FLOAT), CAST(p36 AS FLOAT), CAST(p37 AS FLOAT), CAST(p38 AS FLOAT), CAST(p39 AS FLOAT), CAST(p40 AS FLOAT), CAST(p41 AS FLOAT), CAST(p42 AS FLOAT), CAST(p43 AS FLOAT), CAST(p44 AS FLOAT), CAST(p45 AS FLOAT), CAST(p46 AS FLOAT), CAST(p47 AS FLOAT), CAST(p48 AS FLOAT), CAST(p49 AS FLOAT), CAST(p50 AS FLOAT), CAST(p51 AS FLOAT), CAST(p52 AS FLOAT), CAST(p53 AS FLOAT), CAST(p54 AS FLOAT), CAST(p55 AS FLOAT), CAST(p56 AS FLOAT), CAST(p57 AS FLOAT), CAST(p58 AS FLOAT), CAST(p59 AS FLOAT), CAST(p60 AS FLOAT), CAST(p61 AS FLOAT), CAST(p62 AS FLOAT), CAST(p63 AS FLOAT)] AS features, (CAST(p0 IS NULL AS INTEGER) + CAST(p1 IS NULL AS INTEGER) + CAST(p2 IS NULL AS INTEGER) + CAST(p3 IS NULL AS INTEGER) + CAST(p4 IS NULL AS INTEGER) + CAST(p5 IS NULL AS INTEGER) + CAST(p6 IS NULL AS INTEGER) + CAST(p7 IS NULL AS INTEGER) + CAST(p8 IS NULL AS INTEGER) + CAST(p9 IS NULL AS INTEGER) + CAST(p10 IS NULL AS INTEGER) + CAST(p11 IS NULL AS INTEGER) + CAST(p12 IS NULL AS INTEGER) + CAST(p13 IS NULL AS INTEGER) + CAST(p14 IS NULL AS INTEGER) + CAST(p15 IS NULL AS INTEGER) + CAST(p16 IS NULL AS INTEGER) + CAST(p17 IS NULL AS INTEGER) + CAST(p18 IS NULL AS INTEGER) + CAST(p19 IS NULL AS INTEGER) + CAST(p20 IS NULL AS INTEGER) + CAST(p21 IS NULL AS INTEGER) + CAST(p22 IS NULL AS INTEGER) + CAST(p23 IS NULL AS INTEGER) + CAST(p24 IS NULL AS INTEGER) + CAST(p25 IS NULL AS INTEGER) + CAST(p26 IS NULL AS INTEGER) + CAST(p27 IS NULL AS INTEGER) + CAST(p28 IS NULL AS INTEGER) + CAST(p29 IS NULL AS INTEGER) + CAST(p30 IS NULL AS INTEGER) + CAST(p31 IS NULL AS INTEGER) + CAST(p32 IS NULL AS INTEGER) + CAST(p33 IS NULL AS INTEGER) + CAST(p34 IS NULL AS INTEGER) + CAST(p35 IS NULL AS INTEGER) + CAST(p36 IS NULL AS INTEGER) + CAST(p37 IS NULL AS INTEGER) + CAST(p38 IS NULL AS INTEGER) + CAST(p39 IS NULL AS INTEGER) + CAST(p40 IS NULL AS INTEGER) + CAST(p41 IS NULL AS INTEGER) + CAST(p42 IS NULL AS INTEGER) + CAST(p43 IS NULL AS INTEGER) + CAST(p44 IS NULL AS INTEGER) + CAST(p45 IS NULL AS INTEGER) + CAST(p46 IS NULL AS INTEGER) + CAST(p47 IS NULL AS INTEGER) + CAST(p48 IS NULL AS INTEGER) + CAST(p49 IS NULL AS INTEGER) + CAST(p50 IS NULL AS INTEGER) + CAST(p51 IS NULL AS INTEGER) + CAST(p52 IS NULL AS INTEGER) + CAST(p53 IS NULL AS INTEGER) + CAST(p54 IS NULL AS INTEGER) + CAST(p55 IS NULL AS INTEGER) + CAST(p56 IS NULL AS INTEGER) + CAST(p57 IS NULL AS INTEGER) + CAST(p58 IS NULL AS INTEGER) + CAST(p59 IS NULL AS INTEGER) + CAST(p60 IS NULL AS INTEGER) + CAST(p61 IS NULL AS INTEGER) + CAST(p62 IS NULL AS INTEGER) + CAST(p63 IS NULL AS INTEGER)) AS null_pixels
  FROM pixel_grid
), examples AS (
  SELECT source,
    CASE WHEN starts_with(source, 'incoming/wide/test_') THEN 'test' ELSE 'train' END AS split,
    label, 'class_' || CAST(label AS VARCHAR) AS category, features
  FROM grid WHERE label BETWEEN 0 AND 8 AND null_pixels = 0
)
SELECT source, label, CAST(features AS DOUBLE[]) AS features FROM grid WHERE null_pixels = 0
