SELECT * FROM updated_views
