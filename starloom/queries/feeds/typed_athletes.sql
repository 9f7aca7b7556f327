SELECT * FROM typed_athletes
