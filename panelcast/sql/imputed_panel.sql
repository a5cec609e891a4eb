-- include: imputed_panel
SELECT * FROM imputed_panel
