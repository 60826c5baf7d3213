\t-\r\x1c-\x1f\x{85}\p{Z}
