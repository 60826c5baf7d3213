'[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'
