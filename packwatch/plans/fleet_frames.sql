-- Frames of the monitored car types and models.
SELECT *
FROM {{day_frames}} d
WHERE car_type IN ('KT1E', 'KT1E-EX', 'LM2E')
  AND model IN ('QX7100BEV01', 'QX7100BEV02', 'QX7100BEV03', 'QX7100BEV05', 'QX7100BEV06', 'QX7100BEV09',
                'QX6540BEV02', 'QX6540BEV04')
