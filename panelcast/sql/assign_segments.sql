-- include: frame_seg
SELECT facility_id, city, district, segment FROM frame_seg
