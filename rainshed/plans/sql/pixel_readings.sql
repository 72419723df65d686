-- Every pixel within an image with its vegetation index, and whether it is seen and water.
SELECT *, (nir - red) / nullif(nir + red, 0) AS ndvi,
       coalesce(abs(green) + abs(nir) > 0, false) AS seen, coalesce(green > nir, false) AS water
FROM patch_positions
WHERE in_image
